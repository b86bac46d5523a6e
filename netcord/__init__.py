"""Load tennis competition, venue and ranking feeds and analyse them with Apache Spark."""

import sys

from pyspark import cloudpickle

from netcord.sources.store import Store
from netcord.sources.tables import Tables, open_tables

__all__ = ["Store", "Tables", "open_tables"]

# Serialize the package's code with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
