"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames and the query that applies it to a
folder of tables.  The functions that run inside Spark's Python workers travel with the job by
value, so the executors need numpy and pandas but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
