"""Scans and sinks: the stored tables, raw edge text, text round trips and
idempotent ingestion of edge files."""
