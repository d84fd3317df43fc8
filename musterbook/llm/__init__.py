"""Operators that turn a corpus into training data for language models.

They take DataFrames with the columns `doc_id` (an integer) and `text`. Extra columns of any name are allowed,
and null text is treated as empty. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
