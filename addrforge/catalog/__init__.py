"""Declarative schemas for the service's tables, used by validation, restore and deletion jobs."""
