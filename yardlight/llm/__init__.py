"""Operators that prepare text and embeddings for training language models.

Nothing else in the library depends on this package. See README.md in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
