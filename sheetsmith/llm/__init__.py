"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to the
tables of a folder. Python workers get the code of this package by value, so executors need
PySpark, pyarrow and numpy (and tokenizers for packing), but no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
