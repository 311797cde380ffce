"""Readers and writers: Parquet tables, the layered history store, CSV histories."""
