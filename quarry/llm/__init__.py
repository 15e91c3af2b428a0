"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a DataFrame-to-DataFrame function; ``queries`` applies
them to the stored corpus tables and derives compact digests from their results.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
