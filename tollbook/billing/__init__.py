"""Billing, tariffs and revenue assurance."""
