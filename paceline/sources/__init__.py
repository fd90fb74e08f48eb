"""Readers and writers: Parquet tables, CSV exports, the file inbox and replays."""
