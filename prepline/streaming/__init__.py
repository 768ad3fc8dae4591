"""Structured Streaming variants of the main checks.

Streams are read from Parquet with declared schemas and processed with
``foreachBatch``; each micro-batch publishes its outputs through a commit log
keyed by batch id, so a batch re-executed after a failure is recognised and not
applied twice, and a stopped stream resumes from its checkpoint.
"""
