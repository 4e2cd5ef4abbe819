"""States, cities and their official codes."""
