"""Expressions for cell arrays, where null marks a missing cell. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_no_nulls(cells: str) -> Column:
    """Return whether an array is non-null and contains no nulls."""
    # Searching for a value that never occurs returns null if and only if the array is null or contains a null.
    return F.array_contains(cells, -1).isNotNull()


def cell_count(cells: str) -> Column:
    """Count the non-null cells in an array."""
    return F.array_size(
        F.when(has_no_nulls(cells), F.col(cells)).otherwise(F.array_compact(cells))
    ).cast("bigint")


def cell_sum(cells: str) -> Column:
    """Sum the non-null cells in an array, returning 0 if there are none."""
    return F.expr(f"aggregate({cells}, 0L, (total, cell) -> total + coalesce(cell, 0))")


def count_matching(cells: str, *values: int) -> Column:
    """Count the cells equal to any of `values`, returning 0 for a null array."""
    count_expr = " + ".join(
        f"size({cells}) - size(array_remove({cells}, {value}))" for value in values
    )
    return F.expr(f"coalesce({count_expr}, 0)")


def median_of_sorted(values: str) -> Column:
    """Return the median of a sorted, non-empty array, averaging the two middle values if its length is even."""
    return F.expr(
        f"({values}[shiftright(size({values}) - 1, 1)] + {values}[shiftright(size({values}), 1)]) / 2"
    )


def array_mode(values: str) -> Column:
    """Return the most frequent value in a short array with no nulls, breaking ties by smallest value."""
    sort_key = f"struct(size(array_remove({values}, value)) AS others, value AS value)"
    return F.expr(
        f"array_min(transform(array_distinct({values}), value -> {sort_key})).value"
    )


def array_from_runs(runs: str, size: str) -> Column:
    """Build an array of `size` cells from `runs`, a sorted array of (start, cells), filling gaps with nulls."""

    def repeat_null(count: str) -> str:
        return f"array_repeat(CAST(NULL AS int), {count})"

    # Keep the runs and gaps as separate arrays so that a single `flatten` copies them in compiled code.
    max_length = f"(coalesce(get({runs}, index + 1).start, {size}) - run.start)"
    truncated = f"IF(size(run.cells) > {max_length}, slice(run.cells, 1, {max_length}), run.cells)"
    padded_runs = f"flatten(transform({runs}, (run, index) -> array({truncated}, {repeat_null(f'{max_length} - size(run.cells)')})))"
    leading_nulls = repeat_null(f"coalesce(get({runs}, 0).start, {size})")
    return F.expr(f"flatten(concat(array({leading_nulls}), {padded_runs}))")


def explode_range(count: str | Column) -> Column:
    """Generate one row per integer in [0, `count`). No rows are produced unless `count` is positive."""
    count = F.expr(count) if isinstance(count, str) else count
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))))
