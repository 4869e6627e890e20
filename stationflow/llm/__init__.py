"""Preparation of language-model training data from a corpus of documents.

Each module holds one operation and the job that applies it to the tables of a data
folder. Functions that run in Python tasks are shipped by value, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
