"""tideview: keep a join-and-aggregate view correct under a stream of inserts and deletes.

Modules: ``sources`` (reading the change log and stored tables), ``functions``
(column expressions and SQL statements of results), ``operators``
(skew-tolerant scans, closed-form replay, signed joins, sketches), ``plans``
(the shipping view over snapshots, along the log and incrementally),
``streaming`` (stream maintenance with versioned state) and ``jobs`` (one
function ``(spark, folder) -> DataFrame`` per job).
"""
