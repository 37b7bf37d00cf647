"""marketlake: exchange market-data ingestion and curation on Spark.

Functions here run inside Spark tasks (mapInPandas, applyInPandas and the
stateful tick assembly). They are registered to be pickled by value, so
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
