"""Structured Streaming jobs that incrementally update warehouse tables.

No job sets a watermark, so late rows are never dropped and duplicates are detected however late
they arrive. Results are therefore independent of batch size, arrival order and restarts.
"""
