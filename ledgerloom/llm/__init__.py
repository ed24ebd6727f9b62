"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or pages, messages, benchmark
items) given as a DataFrame; ``queries`` applies them to the tables of a folder. Functions that
run in Python workers are shipped by value, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
