"""Load, analyse and forecast hourly weather for many stations on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so functions that run in Python workers are serialized with their tasks.
# Executors then need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
