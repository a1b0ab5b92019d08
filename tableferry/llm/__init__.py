"""Prepare text for training language models: filter, deduplicate, score, mix and tokenise it.

README.md in this folder describes the operators. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
