"""Lifecycle management for stored events: retention, archiving, compaction and privacy requests."""
