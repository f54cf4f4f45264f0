"""brightwell: Spark-native batch and streaming jobs for a live-stream gift log,
text word counts, small-file packing, catalog tables and a versioned
wide-column cell store.

Subpackages:

- ``functions``: Column expressions (integer validation, Java-style split,
  UTF-16 length, JSON field extraction, ranked-list formatting).
- ``sources``: readers and writers (declared-schema log readers, text, CSV,
  JSON, small files, SequenceFile/MapFile containers, catalog tables, JDBC).
- ``operators``: DataFrame-to-DataFrame jobs (gift report, word counts,
  ranking, aggregations, cell store, sketches, materialisation).
- ``plans``: one function per named job, taking ``(spark, root)`` where
  ``root`` is the folder that holds the input tables.
- ``streaming``: Structured Streaming versions of the ingest and report jobs.

Modules ``workspace`` (where jobs write intermediate and output folders: below
the session's ``spark.checkpoint.dir``) and ``settings`` (session settings
sized for large inputs) support them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
