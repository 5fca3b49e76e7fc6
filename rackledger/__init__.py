"""PySpark jobs that load, audit and analyse an IT estate's inventory, storage and backups.

Every job is a function ``job(spark, source, ...)`` that reads the landing tables in the ``source`` directory
and returns a DataFrame. Jobs that persist data also take a ``target`` directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
