"""Operators that turn a raw text corpus into training data for language models.

They use the library's shared utilities, but nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
