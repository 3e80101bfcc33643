"""Helpers for inspecting Spark physical plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
    "GlobalLimit",
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans executed in the block, including writes."""

    def get_recent_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(count)
        )
        return [runs.apply(index) for index in range(runs.size())]

    plans = []
    baseline_id = max(
        (run.executionId() for run in get_recent_executions(1)), default=-1
    )
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in get_recent_executions(100)
        if run.executionId() > baseline_id
    ]


def get_shuffle_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """Return the partition keys of each hash shuffle in the plan, last shuffle first."""
    shuffles = re.findall(
        r"[- ]Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return [tuple(re.findall(r"(\w+)#\d+", keys)) for keys in shuffles]


def get_parquet_scans(df: DataFrame) -> list[str]:
    """Return the description of each Parquet scan in the plan, including its columns and filters."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return [
        node
        for node in output.getvalue().split("\n\n")
        if re.match(r"\s*\(\d+\) Scan parquet", node)
    ]


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, nested loop joins, row-at-a-time Python UDFs or row limits."""
    plan = get_physical_plan(df)
    assert not [node for node in _UNSCALABLE_OPERATORS if node in plan]
