"""Structured Streaming jobs: file ingest, streaming dedup and the live mart."""
