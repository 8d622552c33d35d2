"""Tollbook: a usage-billing warehouse for telecom operators, built on PySpark."""

__version__ = "0.1.0"
