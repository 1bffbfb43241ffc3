"""Market tick analytics on Spark: feed ingestion, OHLCV bars and labelled anomalies."""

import sys

from pyspark import cloudpickle

# Pickle the package's few Python functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
