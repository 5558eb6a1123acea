"""Resample sources to target weights with pivotal sampling, using only built-in Spark functions.

All documents in a source have the same expected number of copies, ``target / source_size``. The integer
part is guaranteed, and the fractional part is the probability of one extra copy. Sampling these copies
independently would let a source's total deviate from its target. Pivotal sampling (Deville and Tillé, 1998)
instead pairs documents and randomly transfers expected word count between them, without bias, until one is
selected or rejected. The undecided document is then paired with the next. Small groups are processed
independently and their undecided documents are merged in a tree reduction, so no task has to hold more
than one group, regardless of source size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize, union_all
from tillstream.llm.documents import WORD_PATTERN, join_annotations, with_doc_key
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.operators.prefix_sums import with_prefix_sums
from tillstream.storage import ScratchScope, materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for allocating ``budget`` times the corpus word count across sources.

    ``weights`` maps sources to weights, and missing sources default to 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. No document is sampled more than
    ``max_copies`` times; a source's shortfall is redistributed to the others in proportion to their weights.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.budget < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "a mixture needs weights and a budget of 0 or more, a copy and a fan-in of 2"
            )


def plan_source_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are word counts, split on ASCII whitespace. ``target`` is the source's target size, and ``taken``
    is ``copies * size``. A source's last undecided document is rounded to the nearest whole copy, so the
    source misses its target by at most half of one document. The result depends on the rows and the seed,
    not on the partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Rows with null or duplicate ids are treated as ordinary documents. Empty input returns no rows, and
    columns other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    with ScratchScope() as scratch:
        plan = _build_mix_plan(with_doc_key(docs), mixture)
        return scratch.export(
            plan.selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "copies * size AS taken",
                "copies",
            )
        )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row, with all its columns, once per copy assigned by ``plan_source_mix``."""
    docs = with_doc_key(docs)
    with ScratchScope() as scratch:
        copy_counts = scratch.export(
            _build_mix_plan(docs, mixture)
            .filter("copies > 0")
            .select("doc_key", "copies")
        )
    return project(
        join_annotations(docs, copy_counts),
        "original",
        copy="explode(sequence(1, copies))",
    ).select("original.*")


def _build_mix_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    doc_sizes = project(
        docs,
        "doc_key",
        "doc_id",
        "original.source",
        size=f"CAST(regexp_count(text, {WORD_PATTERN}) AS BIGINT)",
    )
    doc_sizes = materialize(doc_sizes)
    sources = project(
        _compute_source_targets(doc_sizes, mixture),
        "source_size",
        "target",
        name="source",
        due="coalesce(try_divide(target, source_size), 0)",
        leaves=f"ceil(documents / {mixture.fan_in})",
    )
    sources = materialize(sources)
    quotas = Lookup(
        sources, estimate_size_bytes(sources, "CAST(name AS STRING)")
    ).attach(doc_sizes, "source <=> name")
    candidates = project(
        quotas.filter("size > 0 AND due > floor(due)"),
        "source",
        "doc_key",
        "size",
        mass="(due - floor(due)) * size",
        node=f"pmod(xxhash64({mixture.seed}, doc_key), leaves)",
    )
    max_leaves = sources.selectExpr("coalesce(max(leaves), 1)").first()[0]
    extra_copies = project(
        _sample_extra_copies(candidates, max_leaves, mixture), "doc_key", extra="1"
    )
    return project(
        join_annotations(quotas, extra_copies, "left"),
        "*",
        copies="IF(size > 0, floor(due), 0) + nvl(extra, 0)",
    )


def _compute_source_targets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``target``: its weight times a common scale factor, capped at its capacity.

    This is water-filling: sources saturate in order of capacity / weight. Assuming that only the preceding
    sources are saturated gives a lower bound on the scale, which is exact for the first unsaturated source.
    """
    sources = summarize(
        doc_sizes, "source", source_size="sum(size)", documents="count(*)"
    )
    sources = project(
        _assign_weights(sources, mixture.weights),
        "*",
        capacity=f"{mixture.max_copies} * source_size",
    )
    sources = materialize(sources)
    total_words, total_weight = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(weight), 0)"
    ).first()
    cumulative_df = with_prefix_sums(
        sources.filter("weight > 0"),
        ["capacity / weight", "source"],
        full_words="capacity",
        full_weight="weight",
    )
    scale_bounds = (mixture.budget * total_words - F.col("full_words")) / F.greatest(
        total_weight - F.col("full_weight"), "weight"
    )
    scale = cumulative_df.select(F.max(scale_bounds)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(F.col("capacity").cast("double"), F.col("weight") * scale)
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    indexed_sources = with_prefix_sums(sources, ["source IS NULL", "source"], place="1")
    return indexed_sources.withColumn(
        "weight",
        F.lit([*map(float, weights)])[(F.col("place") % len(weights)).cast("int")],
    )


def _sample_extra_copies(
    candidates: DataFrame, num_nodes: int, mixture: Mixture
) -> DataFrame:
    """Return the ``doc_key`` of each document selected for an extra copy. ``mass`` is its expected extra words.

    Each node processes its largest documents first, which tends to leave a small one undecided.
    """
    selected_dfs = []
    while True:
        random_expr = f"pmod(xxhash64({mixture.seed}, 'duel', {len(selected_dfs)}, doc_key), {1 << 52}) / {1 << 52}"
        queue_expr = f"sort_array(collect_list(struct(size, doc_key, mass, {random_expr} AS draw)), false)"
        groups = summarize(candidates, "source", "node", queue=queue_expr)
        initial_state = F.expr(
            "named_struct('open', queue[0], 'won', CAST(array() AS ARRAY<BIGINT>))"
        )
        final_state = F.aggregate(
            F.expr("slice(queue, 2, size(queue))"),
            initial_state,
            _pivotal_sampling_step,
        ).alias("outcome")
        level_df = materialize(groups.select("source", "node", final_state))
        selected_dfs.append(project(level_df, doc_key="explode(outcome.won)"))
        candidates = project(
            level_df, "source", "outcome.open.*", node=f"node DIV {mixture.fan_in}"
        )
        if num_nodes == 1:
            return union_all(
                [*selected_dfs, candidates.filter("2 * mass >= size").select("doc_key")]
            )
        num_nodes = -(-num_nodes // mixture.fan_in)


def _pivotal_sampling_step(state: Column, challenger: Column) -> Column:
    """Randomly transfer as much mass as possible to one of two documents, preserving both expected values."""
    current = state.open
    total_mass = current.mass + challenger.mass

    def make_state(undecided: Column, mass: Column, selected_keys: Column) -> Column:
        return F.struct(
            undecided.withField("mass", mass).alias("open"), selected_keys.alias("won")
        )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        selected_state = make_state(
            donor,
            total_mass - recipient.size,
            F.array_append(state.won, recipient.doc_key),
        )
        return F.when(total_mass >= recipient.size, selected_state).otherwise(
            make_state(recipient, total_mass, state.won)
        )

    max_mass = F.least(current.size, total_mass)
    min_mass = total_mass - F.least(challenger.size, total_mass)
    transfer_to_current = (
        challenger.draw * (max_mass - min_mass) < current.mass - min_mass
    )
    return F.when(transfer_to_current, transfer_mass(current, challenger)).otherwise(
        transfer_mass(challenger, current)
    )
