"""Readers and writers: Parquet tables, CSV key files and ledgers, JDBC, HTML export."""
