"""Streaming and incremental maintenance of the stored tables."""
