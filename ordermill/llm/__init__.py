"""Text preparation for language model training: filtering, deduplication, mixing, formatting and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
