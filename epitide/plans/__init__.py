"""Predefined analyses that run against a data directory.

Each public function in the topic modules takes a SparkSession and a directory of input tables,
and returns a DataFrame. Plans that write output also take an ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""
