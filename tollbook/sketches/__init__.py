"""Compact sketches and samples that approximate the full fact table."""
