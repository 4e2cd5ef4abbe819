"""Postal codes: loading, publishing and reporting."""
