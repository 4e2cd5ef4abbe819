"""Export the official registry and reconcile it with the cities table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import city_matcher
from addrforge.operators.ordering import number_rows
from addrforge.sources.delivery import packed_delivery_path
from addrforge.sources.registry_files import read_registry
from addrforge.sources.scratch import new_scratch_path
from addrforge.sources.warehouse import Warehouse, read_tables

# TSV options; values are quoted only when necessary.
LIST_FORMAT = {"sep": "\t", "escape": '"'}


def run_registry_export(
    spark: SparkSession, root: str, folder: str, *, strict: bool = False
) -> DataFrame:
    """Write the registry as ``code<TAB>uf<TAB>name`` to a new folder and return the numbered rows.

    Entries are sorted by state, name and code when the part files are read in filename order.
    """
    entries = read_registry(spark, root).checked(strict).entries
    numbered_entries = number_rows(
        entries, ["uf", "name", "code", "path", "element_no"]
    )
    sorted_entries = numbered_entries.orderBy("position").select("code", "uf", "name")
    sorted_entries.write.csv(
        folder,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **LIST_FORMAT,
    )
    return numbered_entries.select("position", "uf", "name", "code")


def export_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nested registry as a flat, sorted list, independent of input file order."""
    return run_registry_export(
        spark, packed_delivery_path(data_dir), new_scratch_path(spark, "registry")
    )


def run_matcher_training(warehouse: Warehouse, root: str) -> None:
    """Train the city matcher and write ``city_match_scores`` and ``city_matcher_evaluation``.

    The evaluation uses a holdout set of cities that already have an official code.
    """
    entries = read_registry(warehouse.spark, root).entries
    result = city_matcher.score_matches(
        *warehouse.read_all("cities", "states"), entries
    )
    warehouse.commit(
        {
            "city_match_scores": result.matches,
            "city_matcher_evaluation": result.evaluation,
        }
    )


def learn_city_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate matches between cities without an official code and unmatched municipalities.

    The model is trained on cities that already have a code. ``score`` is the estimated match
    probability, and ``is_best`` flags the top candidate for each city.
    """
    warehouse = Warehouse(spark, data_dir)
    run_matcher_training(warehouse, packed_delivery_path(data_dir))
    return warehouse.read("city_match_scores")
