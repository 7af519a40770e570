"""Named queries: functions that take a Spark session and a data directory and return a DataFrame.

The directory contains the tables of :class:`tripflow.sources.tables.TripData`. Queries that write
data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
