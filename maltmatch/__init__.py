"""Beer recommendations from multi-aspect reviews, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
