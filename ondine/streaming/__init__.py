"""Structured Streaming versions of the collector, indexer and live reports."""
