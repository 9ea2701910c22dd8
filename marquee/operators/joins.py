"""Join and repartitioning helpers that keep partitions balanced under key skew."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import (
    KEYS_PER_FILTER,
    get_broadcast_threshold,
    estimate_size_bytes,
    may_underestimate_size,
    parallelism,
    materialize,
)

# Target number of rows per salt bucket for a key in a many-to-many join.
ROWS_PER_SALT = 500

# Target number of output rows per task in ``output_sized_join``.
PAIRS_PER_TASK = 1_000_000

# Maximum number of keys to salt. Any remaining key accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000

# Maximum number of keys to push down to a scan as a filter.
MAX_PUSHED_KEYS = 2_000

# Maximum number of keys to broadcast, based on an exact count.
MAX_BROADCAST_KEYS = 1_000_000

# Bloom filter sizing: keys per 64-bit word, and the maximum number of words (8 MB).
_KEYS_PER_WORD = 4
_MAX_BLOOM_FILTER_WORDS = 2**20

# Minimum table size for a Bloom filter to be worthwhile, in total and per lookup key.
MIN_BLOOM_TABLE_BYTES = 2**19
_BLOOM_TABLE_BYTES_PER_KEY = 16

_BYTES_PER_TASK = 32 * 2**20


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``dimension`` with few rows per key.

    A dimension within Spark's broadcast threshold is broadcast explicitly. Without the hint, Spark may broadcast the
    facts instead, because its size estimates do not account for explodes. For the same reason, a dimension whose size
    may be underestimated is materialized first and sized from its files.

    Above the threshold, adaptive query execution splits skewed partitions, but only if both sides come directly from
    a shuffle, and a dimension that was just grouped by the join keys would skip its shuffle. Adding the hash of the
    keys as a join key forces that shuffle. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    broadcast_threshold = get_broadcast_threshold(facts.sparkSession)
    if estimate_size_bytes(dimension) <= broadcast_threshold and may_underestimate_size(
        dimension
    ):
        dimension = materialize(dimension)
    if estimate_size_bytes(dimension) <= broadcast_threshold:
        return facts.join(F.broadcast(dimension), list(keys), how)
    key_hash = F.hash(*keys)
    joined = facts.withColumn("_hash", key_hash).join(
        dimension.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def salted_join(left: DataFrame, right: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join with salting, for many-to-many joins where input sizes do not reveal the skew.

    A hot key's ``left`` rows are bucketed by the hash of ``salt_by``, and its ``right`` rows are replicated to
    every bucket. ``left`` is read twice and should be cheap to read.
    """
    salted, replicated = _add_salt(
        left, right, _count_salt_buckets(left, key), key, salt_by
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: str, condition: str
) -> DataFrame:
    """Left join on ``key`` and ``condition``, salted as in ``salted_join``. Unmatched left rows are kept, with nulls."""
    salted, replicated = _add_salt(
        left, right, _count_salt_buckets(left, key), key, salt_by
    )
    replicated = replicated.withColumnsRenamed({key: "_key", "_salt": "_copy"})
    join_condition = F.expr(f"{key} = _key AND _salt = _copy AND ({condition})")
    return salted.join(replicated, join_condition, "left").drop(
        "_key", "_salt", "_copy"
    )


def _count_salt_buckets(left: DataFrame, key: str) -> DataFrame:
    return left.groupBy(key).agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_parts"))


def output_sized_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run a salted inner join for small inputs that produce a much larger output.

    Spark sizes tasks by input bytes, so it would sort or group the entire output in a few tasks. This counts the
    output rows per key first and derives the salt buckets and the number of tasks from those counts.
    Both inputs are read twice and should be cheap to read.
    """
    key_counts = (
        left.groupBy(key)
        .agg(F.count("*").alias("n_left"))
        .join(right.groupBy(key).count(), key)
    )
    key_counts = materialize(
        key_counts.withColumn("n_pairs", F.col("n_left") * F.col("count"))
    )
    n_pairs = key_counts.agg(F.sum("n_pairs")).first()[0] or 0
    n_tasks = max(math.ceil(n_pairs / PAIRS_PER_TASK), parallelism(left.sparkSession))
    # Use several buckets per task to even out imbalance from hash partitioning.
    pairs_per_bucket = max(n_pairs // (4 * n_tasks), 1)
    bucket_counts = key_counts.selectExpr(
        key, f"least(ceil(n_pairs / {pairs_per_bucket}), n_left) AS _parts"
    )
    salted, replicated = (
        df.repartition(n_tasks, key, "_salt")
        for df in _add_salt(left, right, bucket_counts, key, salt_by)
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def _add_salt(
    left: DataFrame, right: DataFrame, parts: DataFrame, key: str, salt_by: str
) -> list[DataFrame]:
    """Add a ``_salt`` in each key's ``[0, _parts)`` range: left rows get one, and right rows are replicated to all."""
    hot_keys = F.broadcast(
        parts.filter("_parts > 1").orderBy(F.desc("_parts"), key).limit(MAX_SALTED_KEYS)
    )
    salt = F.expr(f"pmod(xxhash64({salt_by}), coalesce(_parts, 1))")
    all_salts = F.expr("explode(sequence(0, coalesce(_parts, 1) - 1))")
    salted = left.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_parts")
    replicated = (
        right.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_parts")
    )
    return [salted, replicated]


def semi_join(table: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` occurs in ``lookup_df``."""
    if (pruned := prune_by_keys(table, lookup_df, key)) is not table:
        return pruned
    return join_dimension(
        table, lookup_df.select(key).distinct(), [key], "left_semi"
    ).select(table.columns)


def prune_by_keys(table: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to the keys in ``lookup_df`` without shuffling it, or else return ``table`` itself.

    The keys are counted first. A small set is pushed down so the scan can skip files, and a larger one is broadcast.
    """
    if estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession):
        return table
    keys = lookup_df.select(key).dropna().distinct()
    n_keys = keys.count()
    if n_keys <= MAX_PUSHED_KEYS:
        key_batches = batched(sorted(row[0] for row in keys.collect()), KEYS_PER_FILTER)
        return table.filter(
            reduce(or_, (_is_in(key, values) for values in key_batches), F.lit(False))
        )
    if n_keys <= MAX_BROADCAST_KEYS:
        return table.join(F.broadcast(keys), key, "left_semi").select(table.columns)
    return table


def apply_bloom_filter(
    table: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the rows whose ``keys`` occur in ``lookup_df``, allowing a few false positives.

    Returns ``table`` itself if filtering is not worthwhile. The Bloom filter has a bounded size. Unlike a join, it
    handles any number of keys without shuffling the table, and Spark pushes it below the join that removes a stored
    table's superseded rows.
    """
    spark = table.sparkSession
    n_bytes = estimate_size_bytes(table)
    if n_bytes < MIN_BLOOM_TABLE_BYTES or estimate_size_bytes(
        lookup_df
    ) <= get_broadcast_threshold(spark):
        return table
    if n_bytes < (n_keys := lookup_df.count()) * _BLOOM_TABLE_BYTES_PER_KEY:
        return table
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)
    column_types = dict(table.dtypes)
    hash_expr = (
        f"xxhash64({', '.join(f'CAST({key} AS {column_types[key]})' for key in keys)})"
    )
    word_index = F.expr(f"int(pmod(shiftright({hash_expr}, 18), {n_words}))")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    word_masks = lookup_df.select(
        word_index.alias("word"), bitmask.alias("bits")
    ).union(spark.range(n_words).selectExpr("int(id)", "0L"))
    words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = materialize(
        words.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")
        )
    )
    return table.filter(
        F.get(bloom_filter.scalar(), word_index).bitwiseAND(bitmask) == bitmask
    )


def _is_in(key: str, values: Sequence) -> Column:
    """Build an ``IN`` predicate. Integers are inlined as SQL to avoid a JVM call per value."""
    if isinstance(values[0], int):
        return F.expr(f"{key} IN ({', '.join(map(str, values))})")
    return F.col(key).isin(*values)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    Spark sizes tasks by bytes and would otherwise run such a step on only a few cores.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Apply ``repartition_across_cores`` to a small file scan. A large scan has enough partitions and is left as is."""
    is_small = estimate_size_bytes(df) < parallelism(df.sparkSession) * _BYTES_PER_TASK
    return repartition_across_cores(df, *keys) if is_small else df
