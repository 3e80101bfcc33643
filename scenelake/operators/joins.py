"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize, parallelism, spread
from scenelake.limits import BROADCAST_ROWS, ROWS_PER_KEY

# Cap the number of salted keys to bound their broadcast size. Any other key has less than
# 1/10,000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000


def is_broadcastable(df: DataFrame, row_count: int | None = None) -> bool:
    """Check whether a narrow table is within the broadcast row limit. Runs a count unless `row_count` is given."""
    return (df.count() if row_count is None else row_count) <= BROADCAST_ROWS.of(df)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if a narrow table is within the broadcast row limit, and a sort-merge join otherwise.

    Choosing the strategy before the join starts avoids shuffling the other side, which is usually cell data.
    """
    return F.broadcast(df) if is_broadcastable(df, row_count) else df.hint("merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join with a narrow `lookup` table, handling key skew on either side.

    The lookup is broadcast if it is within the row limit. Otherwise both sides are salted as in `join_salted`.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys))
    df_hot_keys = _find_hot_keys(df, keys)
    lookup_hot_keys = _find_hot_keys(lookup, keys)
    df, lookup = _add_salt(df, lookup, df_hot_keys, spread_by, "row_salt")
    lookup, df = _add_salt(lookup, df, lookup_hot_keys, lookup.columns, "table_salt")
    return df.join(lookup.hint("merge"), [*keys, "row_salt", "table_salt"]).drop(
        "row_salt", "table_salt"
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join where `left` may be skewed and `right` has few rows per key.

    Rows are first counted per key. Hot keys in `left` are salted by a hash of the `spread_by` columns,
    and only their matching rows in `right` are replicated for each salt. If there are no hot keys and
    `right` is already partitioned by `keys`, it is not shuffled.
    """
    if not (hot_keys := _find_hot_keys(left, keys)).isEmpty():
        left, right = _add_salt(left, right, hot_keys, spread_by, "salt")
        keys = [*keys, "salt"]
    return spread(left, *keys).join(right.hint("merge"), list(keys), how).drop("salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets (`salts`) each needs."""
    rows_per_key = ROWS_PER_KEY.of(df)
    hot_keys = df.groupBy(*keys).count().filter(F.col("count") > rows_per_key)
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_key), F.lit(parallelism(df.sparkSession))
    )
    return materialize(
        hot_keys.orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("salts"))
    )


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of `skewed`, and repeat each row of `replicated` for every salt of its key."""
    keys = hot_keys.drop("salts").columns
    num_salts = F.coalesce("salts", F.lit(1))
    skewed = skewed.join(F.broadcast(hot_keys), keys, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = replicated.join(F.broadcast(hot_keys), keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return skewed.drop("salts"), replicated.drop("salts")
