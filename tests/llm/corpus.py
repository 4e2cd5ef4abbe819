"""Small synthetic test corpora, with all text generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = {
    "aa": "ka lo mi ta ru se no pa vi de".split(),
    "bb": "sch ung ber ein tz ö ach keit pf ü".split(),
    "cc": "жи ко да ны ст ра ве пу ло ми".split(),
}
# Names that collide with the operators' internal columns or need special quoting.
CLASHING_COLUMNS = "carried text_hash lines dropped repeats before hash slice start key a.b a`b".split()


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "aa") -> str:
    """Generate a line of ``count`` random words."""
    return " ".join(words(rng, count, language))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (``doc_id``, ``text``) rows."""
    return frame(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.select(
        "*", *[lit(name).alias(name) for name in [*CLASHING_COLUMNS, *extra_columns]]
    )


def keeps_clashing_columns(rows: list[dict]) -> bool:
    """Return whether ``rows`` is non-empty and all ``CLASHING_COLUMNS`` values are preserved."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        if (table := Path(data_dir, f"{name}.parquet")).exists():
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    result = connection.sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]
