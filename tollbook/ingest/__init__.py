"""Ingest raw text or staged rows into the fact table: parse, validate, deduplicate and load."""
