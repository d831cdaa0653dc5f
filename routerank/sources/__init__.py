"""Readers and writers: Parquet tables, the raw feed (as lines or by URL) and headed CSV landings."""
