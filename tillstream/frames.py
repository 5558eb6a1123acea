"""DataFrame helpers shared across the library."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.session import defaults

T = TypeVar("T")

ROWS_PER_TASK = 100_000
MAX_PENDING_ACTIONS = 32

_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using each keyword as the alias."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by one derived column per keyword argument."""
    return rows.selectExpr(
        *columns, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def summarize(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by the ``keys`` expressions and compute one aggregate per keyword argument."""
    return rows.groupBy(*map(F.expr, keys)).agg(*alias_expressions(**aggregates))


def compute_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter that uses it, which would
    parse a message once per condition. Wrapping the expressions in a generator prevents this.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def any_of(conditions: Sequence[str]) -> str:
    """Combine one or more SQL conditions with OR, using a balanced tree to limit expression depth."""
    mid = len(conditions) // 2
    return (
        f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"
        if mid
        else f"({conditions[0]})"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` with adaptively sized partitions and unpersist on exit."""
    with defaults(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def compute_global_aggregates(
    rows: DataFrame, /, **aggregates: str
) -> dict[str, object]:
    """Compute aggregates over all ``rows``, using observed metrics to avoid a shuffle."""
    observation = Observation()
    rows.observe(observation, *alias_expressions(**aggregates)).write.save(
        format="noop", mode="append"
    )
    return observation.get


def compact_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame to a partition count based on ``row_count``."""
    return rows.coalesce(1 + row_count // ROWS_PER_TASK)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor() as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    on_result: Callable[[T], None],
) -> None:
    """Run Spark actions concurrently with bounded lookahead, passing results to ``on_result`` in order.

    Result processing stops at the first failure, which is raised once the running actions finish.
    """
    pool = ThreadPoolExecutor(
        min(spark.sparkContext.defaultParallelism, MAX_PENDING_ACTIONS)
    )
    pending = deque()
    try:
        for target in map(inheritable_thread_target(spark), actions):
            pending.append(pool.submit(copy_context().run, target))
            while pending and (pending[0].done() or len(pending) > MAX_PENDING_ACTIONS):
                on_result(pending.popleft().result())
        for future in pending:
            on_result(future.result())
    finally:
        pool.shutdown(cancel_futures=True)
