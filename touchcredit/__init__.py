"""Multi-touch marketing attribution on Spark.

``functions``  column expressions for dates, channel names, ratios, CSV lines and JSON responses
``sources``    readers and writers: folders, archives, databases, stored tables, exports
``operators``  DataFrame transformations: journeys, credits, batches, reports, audits, merges
``models``     fitted and statistical models of attribution, demand and spend
``plans``      end-to-end jobs that read, transform and write data
``streaming``  streaming jobs that update tables incrementally
``queries``    entry points that take a SparkSession and a data directory
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
