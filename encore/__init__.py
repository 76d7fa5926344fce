"""encore: a Spark-native star-schema warehouse for music-streaming activity.

It stages raw JSON activity logs and song-catalog files into typed staging
tables, builds a song-play fact table with user, song, artist and time
dimensions, and runs listening analytics, data-quality checks, incremental
and streaming loads on top of them.  Everything is expressed with the
DataFrame API so that Catalyst plans the work and it scales out with the
cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers that run in tasks (Arrow-batched UDFs) travel with the job,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
