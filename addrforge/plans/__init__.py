"""Jobs and queries that compose operators over stored tables and delivered files.

A *job* is named ``run_...``. It takes a :class:`~addrforge.Warehouse` and commits tables and
reports to it.

A *query* takes a session and a data directory containing ``<table>.parquet`` and a packed delivery,
and returns a DataFrame. A query that shows the effect of a job runs that job in a new directory
under ``spark.checkpoint.dir`` and reads back its output; the data directory is never modified.

Each ``sql`` module has DuckDB SQL equivalents of its sibling queries, and tests compare the two.
"""

from datetime import datetime

# Fixed timestamp that queries write to changed rows, so results are reproducible across runs.
AS_OF = datetime(2026, 7, 1)
