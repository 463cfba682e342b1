"""Operators that prepare text corpora for training language models.

Each module is one operator with a general interface on DataFrames; ``queries`` applies
them to the tables of a corpus folder. Functions that run in Python tasks are shipped by
value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
