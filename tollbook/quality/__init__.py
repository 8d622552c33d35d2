"""Data quality checks and alerting for events and their source feeds."""
