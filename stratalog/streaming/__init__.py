"""Structured Streaming versions of the pipeline's ingest, parse and reports."""
