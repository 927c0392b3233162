"""NumPy and Arrow kernels that Spark tasks run on their partitions."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
