"""Jobs and reports that work on street names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import street_types, streets
from addrforge.plans import AS_OF
from addrforge.sources.scratch import checkpoint, stage
from addrforge.sources.warehouse import Warehouse, read_tables


def split_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the street of each staged postal row into its type and name."""
    split_df = streets.split_streets(*read_tables(spark, data_dir, "postal_rows"))
    return split_df.select("row_no", "street_type", "street_name")


def frequent_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent street names in the deliveries, to reveal placeholders and skew."""
    return streets.find_frequent_names(*read_tables(spark, data_dir, "postal_rows"))


def similar_street_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of similarly named streets in the same city, as merge candidates."""
    return streets.find_similar_pairs(*read_tables(spark, data_dir, "streets"))


def run_spelling_merge(warehouse: Warehouse, *, as_of: datetime) -> None:
    """Merge streets that differ only in case, accents, spacing or the abbreviation of avenue.

    The street with the lowest id is kept and postal codes are remapped to it. The removed
    duplicates are recorded in ``street_merges``.
    """
    existing_streets, postal_codes = warehouse.read_all("streets", "postal_codes")
    variants = stage(streets.find_spelling_variants(existing_streets))
    merges = streets.with_linked_codes(variants, postal_codes).drop("first_cep")
    warehouse.commit(
        {
            "streets": existing_streets.join(variants, "id", "left_anti"),
            "postal_codes": streets.remap_street_links(postal_codes, variants, as_of),
            "street_merges": merges.withColumnRenamed("linked_codes", "moved_codes"),
        }
    )


def merge_street_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spelling variants and return each merged street with its remapped postal code count."""
    warehouse = Warehouse(spark, data_dir)
    run_spelling_merge(warehouse, as_of=AS_OF)
    return warehouse.read("street_merges")


def run_type_prediction(warehouse: Warehouse) -> None:
    """Write ``street_type_predictions`` and, for the held-out streets, ``street_type_accuracy``."""
    predictions = checkpoint(street_types.predict(warehouse.read("streets")))
    warehouse.commit(
        {
            "street_type_predictions": predictions,
            "street_type_accuracy": street_types.held_out_accuracy(predictions),
        }
    )


def predict_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every street's type from its name alone, for imputing missing types."""
    warehouse = Warehouse(spark, data_dir)
    run_type_prediction(warehouse)
    return warehouse.read("street_type_predictions")
