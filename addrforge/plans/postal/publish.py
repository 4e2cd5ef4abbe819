"""Jobs that publish postal codes to downstream systems and validate addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from addrforge.operators import postal
from addrforge.operators.validation import check_addresses
from addrforge.plans.publishing import publish_tables, read_published
from addrforge.sources import jdbc
from addrforge.sources.copies import Target
from addrforge.sources.schemas import SCHEMAS
from addrforge.sources.scratch import new_scratch_path
from addrforge.sources.warehouse import Replace, Warehouse, read_tables


def run_publish(
    warehouse: Warehouse, target: Target, *, batch_size: int = jdbc.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Mirror the stored postal codes to a database table or folder and return the published rows.

    Creates the target or adds its missing columns, preserving any extra ones. Rows are keyed by
    ``cep``, so retries and reruns are idempotent. A database receives only the changed rows,
    ``batch_size`` per transaction, and a folder receives only the key ranges containing them.
    """
    publish_tables(warehouse, target, ["postal_codes"], batch_size)
    published = read_published(warehouse.spark, target, "postal_codes")
    return published.select(*StructType.fromDDL(SCHEMAS["postal_codes"]).names)


def publish_postal_codes(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Publish the postal codes, by default to a new scratch folder, and read them back."""
    target = target or new_scratch_path(spark, "published")
    return run_publish(Warehouse(spark, data_dir), target, batch_size=batch_size)


def run_directory(warehouse: Warehouse) -> None:
    """Write ``address_directory``, partitioned by state to allow partition pruning."""
    directory = postal.build_directory(
        *warehouse.read_all("postal_codes", "streets", "cities", "states")
    )
    # Rebalance so that a small state produces one file and a large one is split across tasks.
    warehouse.commit(
        {"address_directory": Replace(directory.hint("rebalance", "uf"), ["uf"])}
    )


def address_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize each postal code with its street, neighbourhood, city, municipality and state."""
    warehouse = Warehouse(spark, data_dir)
    run_directory(warehouse)
    return warehouse.read("address_directory")


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged address's code, city and street agree, and suggest a code if not."""
    return check_addresses(
        *read_tables(
            spark, data_dir, "postal_rows", "cities", "streets", "postal_codes"
        )
    )
