"""Readers and writers for delivery files, warehouse tables and external databases."""
