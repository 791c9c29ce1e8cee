"""Spark-native batch analytics over a music catalogue, listening logs, climate
records, a people table, a sailing club, text and sparse matrices.

Every job is a function from DataFrames to DataFrames; Catalyst plans the
scans, joins and aggregations.  ``tessera.plans`` holds the named jobs that
read whole tables from a folder of Parquet files.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks (the NumPy scoring and
# routing kernels) travel with the task by value, so executors need only
# PySpark, NumPy and pandas installed, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

