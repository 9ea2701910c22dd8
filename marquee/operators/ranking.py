"""Rank rows within groups, and convert between ranked rows and array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import round_score
from marquee.operators.joins import join_dimension
from marquee.session import checkpoint

Order = Sequence[Column | str]

# Groups with more rows than this are sorted across multiple tasks.
ROWS_PER_TASK = 100_000

# Number of entries in the first page of a ranked list. Each subsequent page doubles the total length.
_FIRST_PAGE_SIZE = 32


def recommendation_order(score_col: str = "score") -> list[Column]:
    """Return the sort order for all recommendation lists: score descending, then movie id ascending."""
    return [round_score(F.col(score_col)).desc(), F.col("mid")]


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups add no extra
    cost. That optimization only applies to small ``k``; larger values fall back to ``rank_within``.
    """
    if k > int(
        df.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold", "1000"
        )
    ):
        return _top_k_large(df, keys, order_by, k, rank_col)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the global top ``n`` rows with a 1-based ``rank``. Uses a single partition only for small results."""
    if n > ROWS_PER_TASK:
        return _top_k_large(df, [], order_by, n, "rank")
    return (
        df.orderBy(*order_by)
        .limit(max(n, 0))
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def _top_k_large(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    return (
        rank_within(df, keys, order_by, rank_col)
        .filter(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Assign 1-based row numbers within groups of any size. The keys must not be null.

    Uses a window function if every group fits in one task. Otherwise the table is range-partitioned and
    sorted, and a group's row numbers in each partition are offset by its row count in preceding partitions.
    """
    keys = list(keys)
    if df.groupBy(keys).count().filter(F.col("count") > ROWS_PER_TASK).isEmpty():
        return df.withColumn(
            rank_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_run": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*keys, "_run").agg(
        F.count("*").alias("_length"), F.max("_row").alias("_last_row")
    )
    last_rank = F.sum("_length").over(Window.partitionBy(*keys).orderBy("_run"))
    offsets = partition_stats.select(
        *keys, "_run", (last_rank - F.col("_last_row")).alias("_shift")
    )
    ranked = indexed.join(offsets, [*keys, "_run"]).withColumn(
        rank_col, F.col("_row") + F.col("_shift")
    )
    return ranked.select(*df.drop(rank_col).columns, rank_col)


def join_top_entries(
    requests: DataFrame, ranked: DataFrame, join_key: str, length_col: str
) -> DataFrame:
    """Join each request to the entries of its list whose ``rank`` is at most the request's ``length_col``.

    The page number is part of the join key, which limits how much of a very long list a short request reads.
    """

    def page_index(rank_col: str) -> Column:
        return F.ceil(
            F.log2(F.greatest(F.col(rank_col) / _FIRST_PAGE_SIZE, F.lit(1.0)))
        )

    request_pages = requests.filter(F.col(length_col) >= 1).withColumn(
        "_page", F.explode(F.sequence(F.lit(0), page_index(length_col)))
    )
    entries = join_dimension(
        request_pages,
        ranked.withColumn("_page", page_index("rank")),
        [join_key, "_page"],
    )
    return entries.filter(F.col("rank") <= F.col(length_col)).drop("_page")


def get_max_requested_length(requests: DataFrame) -> int:
    """Return the largest requested list length (``num``), with a minimum of 1."""
    return requests.agg(F.greatest(F.max("num"), F.lit(1))).first()[0]


def collect_sorted_list(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate a group's values into an array, sorted by ``order_by`` ascending."""
    value = F.col(value) if isinstance(value, str) else value
    entry = F.struct(F.struct(*order_by).alias("place"), value.alias("value"))
    return F.sort_array(F.collect_list(entry))["value"]


def pack_lists(scored: DataFrame, key: str, order_by: Order = ("rank",)) -> DataFrame:
    """Return ``(key, recs)`` with one array of ``(mid, score)`` per key, the format the web service reads."""
    return scored.groupBy(key).agg(
        collect_sorted_list(F.struct("mid", "score"), *order_by).alias("recs")
    )


def with_packed_lists(df: DataFrame, ranked: DataFrame, key: str) -> DataFrame:
    """Add a ``recs`` column to ``df``. Keys with no ranked rows get an empty array."""
    return df.join(pack_lists(ranked, key), key, "left").withColumn(
        "recs", F.coalesce("recs", F.array())
    )


def merge_lists(lists: DataFrame, key: str, k: int) -> DataFrame:
    """Merge each key's partial ``recs`` lists and keep the top ``k`` entries by score."""
    entries = F.flatten(F.collect_list("recs"))
    with_sort_keys = F.transform(
        entries,
        lambda entry: F.struct((-entry["score"]).alias("place"), entry.alias("entry")),
    )
    return lists.groupBy(key).agg(
        F.slice(F.sort_array(with_sort_keys)["entry"], 1, k).alias("recs")
    )


def unpack_lists(
    lists: DataFrame, list_col: str = "recs", limit: int | None = None
) -> DataFrame:
    """Explode each list into one row per entry with its ``rank``, keeping the first ``limit`` entries if set."""
    other_cols = [name for name in lists.columns if name != list_col]
    entries = F.col(list_col) if limit is None else F.slice(list_col, 1, max(limit, 0))
    exploded = lists.select(
        *other_cols, F.posexplode(entries).alias("_index", "_entry")
    )
    return exploded.select(*other_cols, (F.col("_index") + 1).alias("rank"), "_entry.*")
