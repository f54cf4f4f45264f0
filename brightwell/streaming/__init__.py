"""Structured Streaming versions of the ingest, dedup, report, word count and
cell-store jobs. Each keeps its progress in a checkpoint folder so a stopped
job restarts without losing or repeating input."""
