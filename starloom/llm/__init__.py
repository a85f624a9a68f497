"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies the
operators to a folder of tables. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Python workers get the functions themselves, so a cluster needs no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
