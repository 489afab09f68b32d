"""Readers and writers: Parquet tables, the message topic, JDBC and HTTP."""
