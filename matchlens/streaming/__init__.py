"""Structured Streaming versions of the ingest, the marts and the monitors.

They reuse the batch operators on a stream of landed responses; progress and
operator state live in each query's checkpoint, so a stopped query resumes
where it left off without losing or repeating rows.
"""
