"""Readers and writers of the feed's tables, topics and day-partitioned index."""
