"""Track package promotion from development through staging to production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    expr,
    get,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    when,
)

from addrforge.operators.joins import lookup_join
from addrforge.operators.ledger import DONE_STATUSES
from addrforge.operators.merge import recode
from addrforge.operators.ordering import number_rows

# Maps the tag in a package name to its environment, in promotion order.
STAGES = {"DSV": "desenvolvimento", "HMG": "homologacao", "PRD": "producao"}
PACKAGE = ["major", "version", "schema_name"]

_PACKAGE_NAME_PATTERN = (
    rf"(?s)\APKG_({'|'.join(STAGES)})_V([0-9]{{1,18}})_([0-9]{{1,18}})_(.+)\z"
)
_RELEASE_KEY = ["environment", "major", "version"]


def parse_package_names(status_df: DataFrame) -> DataFrame:
    """Parse ``package_name`` into columns and add a rejection ``reason`` for invalid packages."""
    tag, major, version, schema_name = (
        regexp_extract("package_name", _PACKAGE_NAME_PATTERN, group)
        for group in range(1, 5)
    )
    is_wrong_env = recode(tag, STAGES) != col("environment")
    return status_df.withColumns(
        {
            "major": major.try_cast("bigint"),
            "version": version.try_cast("bigint"),
            "schema_name": schema_name,
            "reason": when(tag == "", "bad_name").when(
                is_wrong_env, "wrong_environment"
            ),
        }
    )


def _find_releases_after_gaps(packages: DataFrame) -> DataFrame:
    """Return releases whose direct predecessor in the same environment is not fully deployed."""
    releases = packages.groupBy(*_RELEASE_KEY).agg(
        bool_and("deployed").alias("complete")
    )
    numbered = number_rows(releases, _RELEASE_KEY)
    gaps = numbered.filter("NOT complete").selectExpr(
        "environment", "position + 1 AS position"
    )
    return numbered.join(gaps, gaps.columns).selectExpr(
        *_RELEASE_KEY, "true AS follows_gap"
    )


def compare_stages(valid_packages: DataFrame) -> DataFrame:
    """Return one row per package with its status per stage and any promotion order violations.

    Names that differ only in leading zeros are deduplicated by keeping the lowest name. The input
    is read twice.
    """
    packages = (
        valid_packages.groupBy("environment", *PACKAGE)
        .agg(min_by("status", "package_name").alias("status"))
        .withColumn("deployed", col("status").isin(*DONE_STATUSES))
    )
    statuses = {
        f"{tag.lower()}_status": F.max(when(col("environment") == stage, col("status")))
        for tag, stage in STAGES.items()
    }
    pivoted = (
        lookup_join(packages, _find_releases_after_gaps(packages), _RELEASE_KEY)
        .groupBy(*PACKAGE)
        .agg(
            *[
                coalesce(status, lit("absent")).alias(name)
                for name, status in statuses.items()
            ],
            expr("int(count_if(deployed AND follows_gap)) AS out_of_order"),
        )
    )
    deployed = array(*[col(name).isin(*DONE_STATUSES) for name in statuses])
    next_stage_index = array_position(deployed, False).cast("int") - 1
    return pivoted.select(
        *PACKAGE,
        *statuses,
        get(lit(list(STAGES.values())), next_stage_index).alias("next_environment"),
        (deployed != sort_array(deployed, asc=False)).alias("skipped_stage"),
        "out_of_order",
    )
