"""PySpark jobs for a data lake of GPS feeds from road agencies, and for the lake's security logs.

* ``functions``: Spark SQL expressions for coordinates, timestamps, keys and JSON.
* ``sources``: readers and writers for directories, archives and persisted tables.
* ``operators``: DataFrame transformations.
* ``models``: zones, forecasts and scores learned from the data.
* ``plans``: batch jobs that maintain persisted tables and are safe to retry after a failure.
* ``streaming``: Structured Streaming jobs.
* ``queries``: every job and report as a function of ``(spark, data_dir)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value with their tasks, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
