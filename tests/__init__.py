"""Tests for the addrforge package."""
