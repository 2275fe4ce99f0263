"""Training-data operators: duplicates, classifiers, tokenizing, search, privacy and packing."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with each job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
