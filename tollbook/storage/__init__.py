"""Warehouse tables and scratch storage for intermediate job results."""
