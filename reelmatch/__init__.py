"""Movie recommendation analytics on Spark: loading, charts, models, search, feeds and streams."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
