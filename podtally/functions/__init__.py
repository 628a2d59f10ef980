"""Column expressions and executor-side log file readers."""

import sys

from pyspark import cloudpickle

# Pickle this code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
