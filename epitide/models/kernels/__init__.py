"""NumPy kernels that run on executors to fit short series.

These modules are pickled by value and shipped with each task, so executors need NumPy and pandas
but not this package. They must therefore not import anything from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
