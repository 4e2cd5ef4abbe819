"""Load, export and query street faces."""
