"""Data quality tests and failure reports."""
