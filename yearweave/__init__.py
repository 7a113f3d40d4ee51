"""Build, validate and publish annual statistics by country and region with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
