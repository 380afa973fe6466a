"""Prepare text corpora for training language models: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this subpackage. Functions that run on executors are pickled
by value, so executors need the third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
