"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of texts and the function that
applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Executors may not have this package installed: the code that runs inside
# tasks is shipped with them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
