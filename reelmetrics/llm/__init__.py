"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a folder of
tables.  Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel with their job, so the
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
