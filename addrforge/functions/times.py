"""Column expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    extract,
    lit,
    make_dt_interval,
    regexp_replace,
    replace,
    substring,
)


def timestamp(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")


def floor_to_minutes(moment: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must divide 60 evenly."""
    minute = F.minute(moment)
    remainder = make_dt_interval(
        mins=minute % minutes, secs=extract(lit("second"), moment)
    )
    return moment - remainder


def day_and_minute(moment: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm``, e.g. ``05/03/2026 14:07``.

    Avoids ``date_format``, which would shift times that fall in a daylight-saving gap.
    """
    return regexp_replace(
        moment.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3/$2/$1 $4"
    )


def format_iso_seconds(moment: Column) -> Column:
    """Format a timestamp as ISO 8601 for exported documents, e.g. ``2026-03-05T14:07:59``."""
    return replace(substring(moment.cast("string"), 1, 19), lit(" "), lit("T"))
