"""Analytics for online-game data on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with the tasks that call them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
