"""Streaming and incremental maintenance of the ingest and feature tables."""
