"""Readers and writers: Parquet tables, landed CSV/XML files, the versioned store, exports."""
