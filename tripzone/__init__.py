"""Spark-native trip, place and zone analytics.

The package loads monthly taxi-trip files into a partitioned fact table,
extracts city venues from global place shards, joins venues to zone polygons,
builds daily and per-zone marts, answers governed metric queries, checks data
quality and turns zone statistics into text profiles searchable by vector
similarity.  Every job is a composition of DataFrame operations.

Layout:

* ``sources``   - typed readers for landed files and stored tables, and sinks.
* ``functions`` - column-expression helpers (exact rounding, geometry, text).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs and the named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the ingest and mart jobs.
"""

__all__ = ["config"]
