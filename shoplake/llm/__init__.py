"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator with its own parameters; ``queries`` applies them to a folder of
tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that use them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
