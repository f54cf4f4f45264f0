"""One function per named job, each taking ``(spark, root)`` where ``root`` is
the folder holding the input tables as ``<name>.parquet``."""
