"""Order-dependent monthly payment metric per phone.

For the payments x(1), x(2), ... of a phone and month, ordered by ``seq``, the metric is
m(n) = (m(n-1) + x(n)) / n with m(0) = 0. It is not a mean: 10, 20, 30 gives 15. It is kept for
backward compatibility with existing consumers.

A sequence of consecutive payments applies the affine transform ``previous * scale + shift`` to the
metric. The payments of a hot key can therefore be split into blocks, folded in parallel and then
combined in order. Every payment is included, and no collected array holds more than one block.
"""

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame

from tillstream.frames import project, summarize, union_all
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.storage import materialize

BLOCK_ROWS = 100_000

# A step is either a payment (weight 1) or a previous result (weighted by its payment count).
# A previous result sorts first, and the first step of either kind becomes the initial value.
_SORTED_STEPS_EXPR = "sort_array(collect_list(struct(seq, money, weight)))"
_MIN_SEQ = -(2**63)

# ``reached`` is the last seq included in a previous result; it is null for payment steps.
_STEP_SEQ_RANGE_AGGS = {
    "first_seq": "min(IF(reached IS NULL, seq, NULL))",
    "last_seq": "max(nvl(reached, seq))",
    "reached": "max(reached)",
}
_BLOCK_SEQ_RANGE_AGGS = {
    "first_seq": "min(first_seq)",
    "last_seq": "max(last_seq)",
    "reached": "max(reached)",
}
_OUT_OF_ORDER_ERROR_EXPR = "raise_error(concat('payment ', first_seq, ' comes after a later one of its phone'))"


def count_payments_by_key(payments: DataFrame) -> DataFrame:
    """Count ``payments`` per ``month`` and ``phone``."""
    return summarize(payments, "month", "phone", payments="count(*)")


def compute_monthly_recurrence(
    payments: DataFrame,
    previous_result: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    *,
    sizes: DataFrame | None = None,
    check_order: bool = False,
) -> DataFrame:
    """Compute the metric ``money`` and the payment count ``cnt`` per ``month`` and ``phone``.

    Pass ``previous_result`` to update it incrementally. ``payments`` is read more than once, so it
    should be cached or materialized. Passing the output of ``count_payments_by_key`` as ``sizes``
    saves one scan.

    With ``check_order``, the result and ``previous_result`` also include each key's ``last_seq``, and
    the query fails if a new payment's ``seq`` is not greater than the previous ``last_seq``.
    """
    steps = project(
        payments,
        "month",
        "phone",
        "seq",
        money="double(money)",
        weight="1L",
        reached="bigint(NULL)",
    )
    if sizes is None:
        sizes = count_payments_by_key(payments)
    hot_keys = project(
        sizes.filter(f"payments > {block_rows}"), busy="struct(month, phone)"
    )
    hot_key_lookup = Lookup(hot_keys, estimate_size_bytes(hot_keys, "string(busy)"))
    if previous_result is not None:
        last_seq_expr = "last_seq" if check_order else "NULL"
        initial_steps = project(
            previous_result,
            "month",
            "phone",
            "money",
            seq=f"{_MIN_SEQ}L",
            weight="cnt",
            reached=last_seq_expr,
        )
        steps = union_all([steps, initial_steps])
    if hot_key_lookup.size_bytes == 0:
        metrics = _fold_single_pass(steps)
    else:
        flagged = hot_key_lookup.pinned().attach(steps, "struct(month, phone) = busy")
        metrics = union_all(
            [
                _fold_single_pass(flagged.filter("busy IS NULL")),
                _fold_in_blocks(
                    materialize(flagged.filter("busy IS NOT NULL")), block_rows
                ),
            ]
        )
    order_check = (
        {"last_seq": f"IF(first_seq <= reached, {_OUT_OF_ORDER_ERROR_EXPR}, last_seq)"}
        if check_order
        else {}
    )
    return project(metrics, "month", "phone", "money", "cnt", **order_check)


def _fold_steps_expr(prior_count_expr: str) -> str:
    """Build a SQL aggregate that folds a group's steps into (scale, shift, cnt), given the prior payment count."""
    return f"""aggregate(
        {_SORTED_STEPS_EXPR},
        named_struct('scale', 1D, 'shift', 0D, 'cnt', {prior_count_expr}),
        (run, step) -> named_struct(
            'scale', run.scale / (run.cnt + 1),
            'shift', (run.shift + step.money) / (run.cnt + 1),
            'cnt', run.cnt + step.weight
        )
    )"""


def _fold_single_pass(steps: DataFrame) -> DataFrame:
    folded = summarize(
        steps, "month", "phone", run=_fold_steps_expr("0L"), **_STEP_SEQ_RANGE_AGGS
    )
    return project(folded, "* EXCEPT (run)", money="run.shift", cnt="run.cnt")


def _fold_in_blocks(steps: DataFrame, block_rows: int) -> DataFrame:
    blocks = summarize(
        _with_prior_payment_count(steps),
        "busy",
        f"payments_before div {block_rows} AS block",
        run=_fold_steps_expr("min(payments_before)"),
        **_STEP_SEQ_RANGE_AGGS,
    )
    combine_blocks_expr = """aggregate(
        sort_array(collect_list(struct(block, run.scale, run.shift))),
        0D,
        (before, next) -> before * next.scale + next.shift
    )"""
    metrics = summarize(
        blocks,
        "busy",
        money=combine_blocks_expr,
        cnt="max(run.cnt)",
        **_BLOCK_SEQ_RANGE_AGGS,
    )
    return project(metrics, "busy.*", "* EXCEPT (busy)")


def _with_prior_payment_count(steps: DataFrame) -> DataFrame:
    """Add each step's count of prior payments for its key, sorting each ``seq`` bucket separately."""
    num_buckets = 4 * steps.sparkSession.sparkContext.defaultParallelism
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        relativeError=0.1 / num_buckets,
        inputCol="seq",
        outputCol="slice",
    )
    bucketed = project(
        discretizer.fit(steps).transform(steps), "* EXCEPT (slice)", slice="int(slice)"
    )
    offsets = project(
        summarize(bucketed, "busy", "slice", payments="sum(weight)"),
        "busy",
        "slice",
        earlier_slices="sum(payments) OVER (PARTITION BY busy ORDER BY slice) - payments",
    )
    running_count_expr = "sum(weight) OVER (PARTITION BY busy, slice ORDER BY seq)"
    return project(
        bucketed.join(offsets, ["busy", "slice"]),
        "*",
        payments_before=f"earlier_slices + {running_count_expr} - weight",
    )
