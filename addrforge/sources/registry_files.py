"""Read the official municipality registry: JSON arrays of nested objects, optionally gzipped."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, try_variant_get, upper

from addrforge.errors import RejectedInputError
from addrforge.functions.text import parse_integer, strip_to_null
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.sources.delivery import list_section_files
from addrforge.sources.json_arrays import explode_json_arrays
from addrforge.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# A complete registry has more entries than this.
EXPECTED_MUNICIPALITIES = 5_500

# JSON paths to an entry's state: the older regional hierarchy first, the newer as a fallback.
UF_PATHS = (
    "$.microrregiao.mesorregiao.UF.sigla",
    '$["regiao-imediata"]["regiao-intermediaria"].UF.sigla',
)

_VALID_ENTRY_PREDICATE = "uf IS NOT NULL AND name IS NOT NULL AND code IS NOT NULL"


def warn_if_incomplete(entry_count: int) -> None:
    """Log a warning if the municipality count is too low for a complete registry."""
    if entry_count < EXPECTED_MUNICIPALITIES:
        log.warning(
            "only %d municipalities; expected %d or more",
            entry_count,
            EXPECTED_MUNICIPALITIES,
        )


@dataclass(frozen=True)
class Registry:
    """Flattened registry files: one row per array element, plus one per file with no elements."""

    elements: DataFrame

    @property
    def entries(self) -> DataFrame:
        """Elements with a non-null ``uf``, ``name`` and ``code``, with their path and position."""
        return self.elements.filter(_VALID_ENTRY_PREDICATE).select(
            "path", "element_no", "uf", "name", "code"
        )

    @property
    def unreadable_files(self) -> DataFrame:
        """The paths of the files that hold no JSON array."""
        return self.elements.filter("NOT is_array").select("path")

    def checked(self, strict: bool = False) -> Registry:
        """Materialize and validate the registry.

        Warns about a low entry count and unreadable files. If ``strict``, unreadable files raise.
        """
        elements_df = checkpoint(self.elements)
        entry_count, unreadable_count, example_path = elements_df.selectExpr(
            f"count_if({_VALID_ENTRY_PREDICATE})",
            "count_if(NOT is_array)",
            "min(if(is_array, NULL, path))",
        ).head()
        if unreadable_count:
            message = f"{unreadable_count} municipality file(s) hold no JSON array, such as {example_path}"
            if strict:
                raise RejectedInputError(message)
            log.warning(message)
        warn_if_incomplete(entry_count)
        return Registry(elements_df)


def _flatten(elements_df: DataFrame) -> DataFrame:
    def extract_string(json_path: str) -> Column:
        return try_variant_get("element", json_path, "string")

    flattened_df = with_columns_no_pushdown(
        elements_df,
        uf=upper(
            coalesce(
                *[strip_to_null(extract_string(json_path)) for json_path in UF_PATHS]
            )
        ),
        name=strip_to_null(extract_string("$.nome")),
        code=parse_integer(extract_string("$.id")),
    )
    is_array = isnull("problem").alias("is_array")
    return flattened_df.select("path", is_array, "element_no", "uf", "name", "code")


def read_registry(spark: SparkSession, root: str) -> Registry:
    """Read and flatten all files in a delivery's ``municipalities`` section, regardless of name."""
    return Registry(
        _flatten(explode_json_arrays(list_section_files(spark, root, "municipalities")))
    )
