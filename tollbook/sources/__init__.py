"""Readers and writers for external data: datasets, delivered files, databases and exports."""
