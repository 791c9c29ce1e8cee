"""Readers and writers: Parquet tables, CSV, JSON lines, tagged text files and
the layout-aware Parquet writers."""
