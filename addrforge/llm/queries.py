"""Run each operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    length,
    lit,
    posexplode,
    sha1,
    sha2,
    size,
    spark_partition_id,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
    zip_with,
)

from addrforge.llm import (
    bpe,
    language,
    packing,
    sharding,
    toxicity,
    vectors,
    warc,
    whitening,
)
from addrforge.llm.alignment import align_tokens, score_links
from addrforge.llm.exact_search import top_inner_products
from addrforge.llm.line_dedup import dedup_lines
from addrforge.llm.multi_index import build_index
from addrforge.llm.near_dedup import near_duplicates
from addrforge.llm.substring_dedup import dedup_substrings
from addrforge.llm.token_pairs import TokenizerPair
from addrforge.plans import AS_OF
from addrforge.sources.scratch import new_scratch_path, stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from a data directory.

    The table is repartitioned if it has so few row groups that most cores would be idle.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) >= cores:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return df if 2 * non_empty_partitions >= cores else df.repartition(cores)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece with a token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, bpe.compile_tokenizer(docs))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    doc_sizes = docs.select("doc_id", sharding.text_size().alias("size"), checksum)
    assignments = sharding.assign_shards(
        doc_sizes, sharding.equal_text_links(docs), shards=8
    )
    return assignments.selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding.

    The search budget is calibrated on embeddings outside the query set.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    is_query = col("vec_id") % 20 == 0
    budget = index.measure_budget(embeddings.filter(~is_query), k=20)
    return index.search(embeddings.filter(is_query), k=20, budget=budget)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in earlier documents, and hash the remaining text."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five neighbours by integer inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings that occur in earlier documents, and report the removed spans."""
    return dedup_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, bpe.compile_tokenizer(docs), round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive under the checkpoint directory and read them back."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir, AS_OF)
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        coalesce(length("payload"), "declared_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "declared_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.filter(~language.held_out()))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id",
        language.held_out().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score the links by frequency."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned = align_tokens(docs, TokenizerPair.read(), [*count_cols, "groups", "links"])
    digest = expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    scored = score_links(aligned.select("doc_id", *count_cols, digest, "links"))
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted"
    )


def _sum_squared_deviations(df: DataFrame, row_count: int) -> Column:
    """Return the exact sum of (n * x - S) squared over an integer vector x.

    Here n is ``row_count`` and S holds the per-dimension sums. Returns null on 64-bit overflow.
    """
    exploded = df.select(posexplode("embedding"))
    sums = [
        total
        for _, total in sorted(exploded.groupBy("pos").agg(try_sum("col")).collect())
    ]

    def square_deviation(value: Column, total: Column) -> Column:
        deviation = try_subtract(try_multiply(zeroifnull(value), lit(row_count)), total)
        return try_multiply(deviation, deviation)

    squares = zip_with("embedding", lit(sums).cast("array<bigint>"), square_deviation)
    return aggregate(squares, lit(0).cast("bigint"), try_add)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise finite embeddings to integers and whiten along the top 8 principal components."""
    quantised = transform(
        "embedding", lambda x: floor(x.cast("double") * 1024) + 100_000
    )
    finite_df = read_table(spark, data_dir, "embeddings").filter(vectors.is_finite())
    embeddings = stage(finite_df.select("vec_id", quantised.alias("embedding")))
    model = whitening.fit_whitening(embeddings, components=8)
    deviation = _sum_squared_deviations(embeddings, model.moments.count).alias(
        "deviation"
    )
    whitened = stage(
        whitening.whiten(embeddings, model).select("vec_id", deviation, "whitened")
    )
    return whitened.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.moments.count).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )
