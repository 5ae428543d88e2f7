"""Text corpus preprocessing for language model training: filtering, deduplication, search and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
