"""Gated ingestion, data quality and analytics for marketplace data on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
