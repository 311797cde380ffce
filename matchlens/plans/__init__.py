"""End-to-end jobs: hourly ingest, refresh of the raw tables and marts, and their cycle."""
