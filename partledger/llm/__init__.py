"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value: the workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
