"""Skew-resistant joins for data in which one key holds a large share of the rows.

Most operators avoid skew by aggregating to a bounded number of rows per key before they join.
These joins cover the remaining cases, where every row must be preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.dates import bit_mask
from churnmart.runtime import checkpoint

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_PIECE = 500
MAX_SALT_BUCKETS = 50_000
# Only this many of the largest keys are salted, which bounds the hot-key broadcast. Any other
# key holds at most 1/10,000 of the rows and is joined in a single bucket.
MAX_HOT_KEYS = 10_000

# Broadcast row limits: one for ids and bounded-length labels, one for plain 8-byte hashes.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_HASHES = 2_000_000

# Bloom filter sizing: keys per 64-bit word, and a word limit that bounds the broadcast size.
BLOOM_KEYS_PER_WORD = 4
MAX_BLOOM_WORDS = 8_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def in_tasks(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Repartition by key into `tasks` partitions, which AQE does not coalesce. No-op for None."""
    return rows.repartition(tasks, key) if tasks else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str], buckets_col: str) -> DataFrame:
    return _allocate_salt_buckets(
        rows.groupBy(*on).agg(F.count("*").alias("_rows")), on, "_rows", buckets_col
    )


def _allocate_salt_buckets(
    keys: DataFrame, on: Sequence[str], size: str, buckets_col: str
) -> DataFrame:
    """Return the largest keys with the number of salt buckets for each."""
    return (
        keys.filter(F.col(size) > ROWS_PER_PIECE)
        .orderBy(F.desc(size), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on,
            F.least(
                F.ceil(F.col(size) / ROWS_PER_PIECE), F.lit(MAX_SALT_BUCKETS)
            ).alias(buckets_col),
        )
    )


def _hash_salt(buckets_col: str, spread_by: Sequence[Column | str]) -> Column:
    return F.pmod(F.xxhash64(*spread_by), F.coalesce(buckets_col, F.lit(1)))


def _explode_salts(buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(buckets_col, F.lit(1)) - 1))


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
    size: str | None = None,
) -> DataFrame:
    """Join `rows` to a large `lookup_df` with few rows per key, using null-safe equality.

    Hot keys are salted by the hash of `spread_by`, and only their rows in `lookup_df` are
    replicated to each salt bucket. If `lookup_df` is an aggregate of `rows` grouped by `on`,
    `size` can name its row count column to skip the hot-key detection pass.
    """
    hot_keys = F.broadcast(
        _allocate_salt_buckets(lookup_df, on, size, "_pieces")
        if size
        else _find_hot_keys(rows, on, "_pieces")
    )
    salted_df = join_null_safe(rows, hot_keys, on, "left").select(
        *rows.columns, _hash_salt("_pieces", spread_by).alias("_piece")
    )
    replicated_df = join_null_safe(lookup_df, hot_keys, on, "left").select(
        *lookup_df.columns, _explode_salts("_pieces").alias("_piece")
    )
    return join_null_safe(salted_df, replicated_df, [*on, "_piece"], how).drop("_piece")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of their size is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(rows)


def few_enough_to_broadcast(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> bool:
    """Return whether broadcasts are enabled and the row count is within `max_rows`."""
    return _get_broadcast_threshold(rows) >= 0 and rows.count() <= max_rows


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the row count allows it. Assumes fixed-width rows."""
    return F.broadcast(rows) if few_enough_to_broadcast(rows, max_rows) else rows


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join with `salted_lookup_join`, unless either side is small enough to broadcast."""
    if fits_broadcast(rows) or fits_broadcast(lookup_df):
        return join_null_safe(rows, lookup_df, on, how)
    return salted_lookup_join(rows, lookup_df, on, spread_by, how)


def lookup_join_by_row_count(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Like `lookup_join`, but use the row count, as Spark overestimates checkpointed table sizes."""
    if few_enough_to_broadcast(lookup_df):
        return join_null_safe(rows, F.broadcast(lookup_df), on, how)
    return salted_lookup_join(rows, lookup_df, on, spread_by, how)


def skew_split_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    counts: DataFrame | None = None,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    fold: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner-join `rows` to a `lookup_df` with few rows per key. Null keys never match.

    Hot-key rows are not shuffled; only their matching rows in `lookup_df` are broadcast.
    Passing `counts` (the large keys with a `count` column) skips the hot-key detection pass.
    `shape` transforms all joined rows. `fold` is then applied to the hot-key rows only, and can
    pre-aggregate them within their partitions.
    """
    if fits_broadcast(rows) or fits_broadcast(lookup_df):
        return shape(rows.join(lookup_df, key))
    if counts is None:
        largest_keys = _find_hot_keys(rows, [key], "_pieces")
    else:
        largest_keys = _allocate_salt_buckets(counts, [key], "count", "_pieces")
    hot_keys = F.broadcast(checkpoint(largest_keys.select(key)))
    if hot_keys.isEmpty():
        return shape(rows.join(lookup_df, key))
    hot_lookup_df = F.broadcast(checkpoint(lookup_df.join(hot_keys, key, "left_semi")))
    non_skewed_df = shape(rows.join(hot_keys, key, "anti").join(lookup_df, key))
    return non_skewed_df.unionByName(fold(shape(rows.join(hot_lookup_df, key))))


def join_child_tables(
    parents: DataFrame,
    key: str,
    first_child: tuple[DataFrame, str],
    second_child: tuple[DataFrame, str],
) -> DataFrame:
    """Left-join two child tables, each given with its id column, to their parents.

    Skewed parent keys are salted on a two-dimensional grid: records of the first child hash to a
    grid row and records of the second to a grid column, so each pair matches in exactly one bucket.
    All three tables are shuffled once, by key and salt, and the join output is never shuffled.
    If no key is skewed, the joins preserve the partitioning of `parents`.
    """
    (first_df, first_id), (second_df, second_id) = first_child, second_child
    bucket_counts = union_all(
        [
            _find_hot_keys(first_df, [key], "_height"),
            _find_hot_keys(second_df, [key], "_width"),
        ]
    )
    hot_keys = checkpoint(
        bucket_counts.groupBy(key).agg(
            *(F.max(c).alias(c) for c in ("_height", "_width"))
        )
    )
    if hot_keys.isEmpty():
        return parents.join(first_df, key, "left").join(
            second_df.hint("merge"), key, "left"
        )

    def add_salts(rows: DataFrame, row_salt: Column, column_salt: Column) -> DataFrame:
        with_bucket_counts = rows.join(F.broadcast(hot_keys), key, "left")
        return with_bucket_counts.withColumn("_row", row_salt).withColumn(
            "_column", column_salt
        )

    all_row_salts = _explode_salts("_height")
    all_column_salts = _explode_salts("_width")
    first_df = add_salts(first_df, _hash_salt("_height", [first_id]), all_column_salts)
    second_df = add_salts(second_df, all_row_salts, _hash_salt("_width", [second_id]))
    # Sort-merge joins stream a bucket's pairs; consecutive broadcast joins would buffer them all.
    first_df, second_df = (
        child.drop("_height", "_width").hint("merge") for child in (first_df, second_df)
    )
    # Small buckets fan out to large outputs, so AQE must not coalesce them by input size.
    tasks = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [key, "_row", "_column"]
    # A salted parent is known to have children, so an empty bucket must not add a null row.
    return (
        add_salts(parents, all_row_salts, all_column_salts)
        .repartition(tasks, *join_keys)
        .join(first_df, join_keys, "left")
        .filter(F.col(first_id).isNotNull() | F.col("_height").isNull())
        .join(second_df, join_keys, "left")
        .filter(F.col(second_id).isNotNull() | F.col("_width").isNull())
        .drop("_row", "_column", "_height", "_width")
    )


def build_prefilter(
    keys: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops rows with no match in `keys` during the scan.

    This is only an optimization: all matching rows are kept, but false positives are possible, so
    an exact join must follow. Small key sets are broadcast as hashes and large ones as a Bloom
    filter, whose false positive rate is about 1% up to 32 million keys and rises gradually beyond.
    """
    if _get_broadcast_threshold(keys) < 0:
        return lambda rows: rows
    filter_df, condition = _build_key_filter(keys, on)
    return lambda rows: rows.join(filter_df, condition, "left_semi")


def _build_key_filter(keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a bounded-size broadcast filter and a join condition with no false negatives."""
    key_hash = F.xxhash64(*on)
    key_count = keys.count()
    if key_count <= MAX_BROADCAST_HASHES:
        filter_df = keys.select(key_hash.alias("_wanted"))
        condition = key_hash == F.col("_wanted")
    else:
        word_index = F.pmod(
            key_hash, F.lit(min(key_count // BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS))
        )
        mask = reduce(
            Column.bitwiseOR,
            (bit_mask(F.hash(key_hash, F.lit(seed))) for seed in range(4)),
        )
        filter_df = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        condition = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
    return F.broadcast(filter_df), condition


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an exact, null-safe semi-join on the columns of `keys`, shuffling few non-matches."""
    on = keys.columns
    if few_enough_to_broadcast(keys):
        return join_null_safe(rows, F.broadcast(keys), on, "left_semi")
    return join_null_safe(
        build_prefilter(keys, on)(rows), keys.distinct(), on, "left_semi"
    )


def excluding(
    rows: DataFrame, keys: DataFrame, regroup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Perform an exact, null-safe anti-join on the columns of `keys`.

    Unless broadcasts are disabled, nearly all returned rows avoid a shuffle regardless of the
    number of keys. `regroup` is applied to the few false positives shuffled for the exact check.
    """
    on = keys.columns
    if few_enough_to_broadcast(keys):
        return join_null_safe(rows, F.broadcast(keys), on, "anti")
    if _get_broadcast_threshold(keys) < 0:
        return join_null_safe(rows, keys, on, "anti")
    filter_df, condition = _build_key_filter(keys, on)
    false_positives = join_null_safe(
        rows.join(filter_df, condition, "left_semi"), keys, on, "anti"
    )
    return rows.join(filter_df, condition, "anti").unionByName(regroup(false_positives))
