"""Readers and writers: Parquet tables, JDBC databases, CSV and text files, SQL views."""
