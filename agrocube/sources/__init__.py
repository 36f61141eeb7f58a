"""Scans with declared schemas, packed-value decoding and table sinks."""
