"""A size-bounded Bloom filter, built and probed using only column expressions.

It lets non-matching rows bypass a join and its shuffle. All bits for a key are stored in one
64-bit word (Putze, Sanders and Singler, 2007), so a membership test is a single array lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright, xxhash64

# Limits the size of the filter, which is collected to the driver and sent to every task.
MAX_FILTER_BYTES = 32 << 20

# These values give a false positive rate of about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5


def _word_index_and_mask(
    columns: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    mask_hash = xxhash64(*columns, lit(1))
    # A 64-bit shift uses only the lowest six bits of the shift amount.
    shifts = [
        shiftright(mask_hash, 32 + 6 * n).cast("int") for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    ]
    return pmod(xxhash64(*columns), lit(num_words)).cast("int"), reduce(
        Column.bitwiseOR, bits
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys``.

    Every row is in exactly one output. Exceeding the filter's capacity increases false positives
    but never causes false negatives. ``keys`` is read twice, so stage it first.
    """
    if df.select(*keys.columns).dtypes != keys.dtypes:
        raise TypeError(
            f"the columns {keys.columns} must have the same types on both sides"
        )
    bitset = np.zeros(
        max(1, min(keys.count() // _KEYS_PER_WORD, max_bytes // 8)), np.int64
    )
    word_index, mask = _word_index_and_mask(keys.columns, len(bitset))
    word_masks = (
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    bitset_table = pa.table(
        {"words": pa.ListArray.from_arrays([0, len(bitset)], bitset)}
    )
    # A scalar subquery keeps the array out of the query plan that Spark compares and prints.
    might_match = (
        df.sparkSession.createDataFrame(bitset_table)
        .scalar()[word_index]
        .bitwiseAND(mask)
        == mask
    )
    return df.filter(might_match), df.filter(~might_match)
