"""Turn the tables in large collections of PDF reports into queryable datasets with Spark."""

import sys

from pyspark import cloudpickle

from gridmill.options import DetectionSettings, RepairOptions

__all__ = ["DetectionSettings", "RepairOptions"]

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
