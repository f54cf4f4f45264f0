"""Readers and writers: logs, text, CSV, JSON, small files, packed containers,
catalog tables and JDBC."""
