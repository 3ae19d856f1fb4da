"""Operators that prepare text for language-model training.

Each module holds one operator: a function that takes DataFrames and returns
a DataFrame, and a thin query that applies it to the stored tables. Inputs may
carry any further columns; an operator reads only those it names.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
