"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Python code that runs inside tasks
travels with them (it is pickled by value), so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
