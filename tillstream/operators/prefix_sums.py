"""Compute prefix sums over a whole table without moving it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize
from tillstream.storage import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], /, **value_exprs: str
) -> DataFrame:
    """Add a column for each keyword argument, summing its SQL expression over all preceding rows.

    ``order_by`` lists ascending SQL sort expressions that must uniquely order the rows. The data is
    range-partitioned and summed per partition; only the partition totals, one row each, are broadcast.
    """
    repartitioned_df = df.repartitionByRange(*map(F.expr, order_by))
    materialized_df = materialize(
        project(repartitioned_df, "*", range_no="spark_partition_id()")
    )
    partition_totals_df = summarize(
        materialized_df,
        "range_no",
        **{name: f"sum({sql})" for name, sql in value_exprs.items()},
    )
    offset_exprs = {
        f"carried_{name}": f"sum({name}) OVER (ORDER BY range_no {_PRECEDING_ROWS_FRAME})"
        for name in value_exprs
    }
    partition_window = f"OVER (PARTITION BY range_no ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"
    sum_exprs = {
        name: f"coalesce(carried_{name}, 0) + coalesce(sum({sql}) {partition_window}, 0)"
        for name, sql in value_exprs.items()
    }
    joined_df = materialized_df.join(
        F.broadcast(project(partition_totals_df, "range_no", **offset_exprs)),
        "range_no",
    )
    return project(joined_df, "*", **sum_exprs).drop("range_no", *offset_exprs)
