"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, beside it, the
job that applies it to the tables of a corpus folder (``documents``, ``pages``,
``benchmark``, ``labels``).  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# The functions travel to the Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
