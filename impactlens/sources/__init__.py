"""Readers and writers: fixed archive schemas, JSON Lines scans, table sinks."""
