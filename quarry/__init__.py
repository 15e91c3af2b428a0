"""Catalog crawling, loading, indexing and search as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
