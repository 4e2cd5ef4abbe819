"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of their names, and recompute ``n_chars`` where the
text changed. Every stage accepts an empty table. Handling of nulls, ties and duplicate rows follows
the underlying operator and is described in each stage's docstring.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from addrforge.llm.bpe import compile_tokenizer
from addrforge.llm.columns import fold, unpack_columns
from addrforge.llm.language import fit_languages, held_out, identify_languages
from addrforge.llm.line_dedup import dedup_lines
from addrforge.llm.near_dedup import drop_near_duplicates
from addrforge.llm.packing import pack_documents
from addrforge.llm.queries import read_table
from addrforge.llm.substring_dedup import dedup_substrings
from addrforge.sources import filesystem
from addrforge.sources.scratch import stage_result


def _rebuild_documents(
    df: DataFrame, docs: DataFrame, text_changed: Column
) -> DataFrame:
    """Restore the schema of ``docs``, updating ``n_chars`` and dropping rows that became blank."""
    df = df.filter(~text_changed | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(text_changed, length).otherwise(col("carried.n_chars"))
        df = df.withColumn("carried", col("carried").withField("n_chars", n_chars))
    return unpack_columns(df, docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches none of the languages in ``lang``.

    The filter ignores a row's own label, its ID and whether it is duplicated.
    """
    model = fit_languages(docs.filter(~held_out()))
    return unpack_columns(
        identify_languages(fold(docs), model).filter("NOT rejected"), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in a document with a smaller ID, and drop rows that become blank.

    Rows with a null ID, or whose text was already null or blank, are kept. Rows that share an ID
    are not deduplicated against each other.
    """
    return _rebuild_documents(dedup_lines(fold(docs)), docs, col("n_dropped") > 0)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicate documents.

    Line deduplication has already removed shared lines, so documents are compared on both their
    current text and their original text, if ``sf_dir`` has a ``documents`` table. Rows with null or
    blank text or a null ID are kept without clustering. Rows that share an ID collapse into one.
    """
    has_originals = filesystem.exists(spark, f"{sf_dir}/documents.parquet")
    originals = read_table(spark, sf_dir, "documents") if has_originals else None
    return drop_near_duplicates(docs, originals)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a document with a smaller ID, and drop rows that become blank.

    Rows with a null ID, or whose text was already null or blank, are kept. Rows that share an ID
    are not deduplicated against each other.
    """
    return _rebuild_documents(
        dedup_substrings(fold(docs)), docs, col("removed_bytes") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's token IDs, checksum and position.

    Null or empty text yields a single end token, and long text fills whole sequences first. Every
    row is packed, including duplicates and rows with a null ID. Among chunks of equal length, the
    one with the smaller document ID is placed first.
    """
    return pack_documents(docs, compile_tokenizer(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_near_duplicate),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's result is materialized as Parquet on shared storage, and its intermediate tables
    are deleted as soon as that result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
