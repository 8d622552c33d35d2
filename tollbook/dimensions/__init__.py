"""Dimension table builds and maintenance."""
