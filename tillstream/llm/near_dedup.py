"""Near-duplicate detection with Order MinHash candidates, banded alignment and connected components.

Texts with identical word sequences are collapsed into one. Texts that share a signature form an LSH
*bucket*. Buckets are never truncated or expanded into all pairs:

1. Each member is aligned with the bucket's most central member, its *pivot*. This connects a cluster of
   near duplicates with a number of alignments that is linear in its size.
2. If a bucket still contains several clusters, its cross-cluster candidate pairs are aligned too.
3. Unrelated texts with common boilerplate create oversized buckets with many clusters. For step 2 they are
   re-bucketed by their rarest words. Near duplicates always share one, so this saves work and loses no edges.
"""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.llm.arrays import BATCH_BYTES, map_batches
from tillstream.llm.documents import (
    semi_join_docs,
    join_annotations,
    get_doc_id_type,
    with_doc_key,
    anti_join_docs,
)
from tillstream.llm.order_minhash import ROUNDING_TOLERANCE, OrderMinHash
from tillstream.operators.components import connected_components, apply_component_labels
from tillstream.operators.skew import salted_join, with_group_aggregates
from tillstream.storage import ScratchScope, materialize

# A bucket is oversized if more than this many texts are outside its largest cluster.
CROWD_STRAYS = 64


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near duplicates, returning each document's ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    A cluster is a connected component of near duplicates, and ``class_id`` is its smallest id, with nulls
    sorted last. Exactly one row per cluster is kept, even among duplicate rows. Texts without words, such as
    null and empty ones, are clustered only if identical. Texts are sketched and aligned without truncation.
    Empty input returns no rows, and other columns are ignored.
    """
    with ScratchScope() as scratch:
        return scratch.export(
            _cluster_documents(with_doc_key(docs), method).drop("doc_key")
        )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    docs = with_doc_key(docs)
    with ScratchScope() as scratch:
        return anti_join_docs(
            docs,
            scratch.export(
                _cluster_documents(docs, method).filter("NOT kept").select("doc_key")
            ),
        )


def _cluster_documents(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    schema = f"doc_key bigint, doc_id {get_doc_id_type(docs)}, digest binary, n_words bigint, sketch array<bigint>"
    with ScratchScope() as scratch:
        sketches = materialize(
            map_batches(
                docs.select("doc_key", "doc_id", "text"), method.sketch_batch, schema
            )
        )
        grouped_sketches = scratch.export(
            with_group_aggregates(sketches, ["digest"], family="min(doc_key)")
        )
    distinct_sketches = grouped_sketches.filter("doc_key = family").select(
        "doc_key", "n_words", "sketch"
    )
    members = _assign_lsh_buckets(distinct_sketches, method)
    texts = materialize(
        semi_join_docs(docs, materialize(members.select("doc_key").distinct())).select(
            "doc_key", "text"
        )
    )

    pivot_pairs = project(members.filter("doc_key != pivot"), a="doc_key", b="pivot")
    labels = connected_components(_verified(pivot_pairs, texts, method))
    labelled_members = join_annotations(
        members.filter("doc_key != pivot"), labels.toDF("doc_key", "component"), "left"
    )
    unresolved_df = _find_unresolved_members(
        project(
            labelled_members, "bucket", "doc_key", family="coalesce(component, doc_key)"
        )
    )
    unresolved_df = _split_oversized_buckets(materialize(unresolved_df), texts, method)
    unresolved_df = materialize(
        salted_join(unresolved_df, distinct_sketches, ["doc_key"])
    )
    cross_cluster_edges = materialize(
        _verified(_find_cross_cluster_pairs(unresolved_df, method), texts, method)
    )
    if not cross_cluster_edges.isEmpty():
        labels = connected_components(cross_cluster_edges.union(labels))

    clustered_df = materialize(
        apply_component_labels(
            grouped_sketches.select("doc_key", "doc_id", "family"), "family", labels
        )
    )
    cluster_stats = with_group_aggregates(
        clustered_df,
        ["family"],
        keeper="min(struct(doc_key, doc_id))",
        class_size="count(*)",
    )
    return cluster_stats.selectExpr(
        "doc_key",
        "doc_id",
        "keeper.doc_id AS class_id",
        "class_size",
        "doc_key = keeper.doc_key AS kept",
    )


def _assign_lsh_buckets(sketches: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``bucket``, ``doc_key`` and ``pivot`` for buckets with at least two texts.

    Each text is excluded from its ``min_agreement - 1`` largest buckets, which come from boilerplate.
    Two texts with enough matching signatures still collide in the smallest bucket that they share.
    """
    entries = project(sketches, "doc_key", bucket="explode(sketch)")
    ranked_df = project(
        with_group_aggregates(entries, ["bucket"], crowd="count(*)").filter(
            "crowd > 1"
        ),
        "bucket",
        "doc_key",
        centrality="sum(crowd - 1) OVER (PARTITION BY doc_key)",
        place="row_number() OVER (PARTITION BY doc_key ORDER BY crowd DESC, bucket)",
    )
    members = materialize(
        ranked_df.filter(f"place >= {method.min_agreement}").drop("place")
    )
    members_with_pivot = with_group_aggregates(
        members, ["bucket"], centre="max(struct(centrality, doc_key))", crowd="count(*)"
    )
    return materialize(
        project(
            members_with_pivot.filter("crowd > 1"),
            "bucket",
            "doc_key",
            pivot="centre.doc_key",
        )
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with the ``largest`` cluster and the count outside it (``strays``)."""
    members = materialize(members)
    cluster_sizes = summarize(members, "bucket", "family", size="count(*)")
    bucket_stats = summarize(
        cluster_sizes,
        "bucket",
        strays="sum(size) - max(size)",
        largest="max(struct(size, family)).family",
    )
    return salted_join(members, bucket_stats.filter("strays > 0"), ["bucket"])


def _split_oversized_buckets(
    unresolved_df: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Split oversized buckets by rare words. Buckets that share a cluster are handled as one group (``crowd``)."""
    oversized_df = unresolved_df.filter(f"strays > {CROWD_STRAYS}")
    if oversized_df.isEmpty():
        return unresolved_df
    with ScratchScope() as scratch:
        group_labels = connected_components(
            project(oversized_df.filter("family != largest"), a="family", b="largest")
        )
        members = materialize(
            project(oversized_df, "doc_key", "family", crowd="family").distinct()
        )
        rebucketed_df = _find_unresolved_members(
            _bucket_by_rarest_words(
                join_annotations(
                    texts, apply_component_labels(members, "crowd", group_labels)
                ),
                method,
            )
        )
        return scratch.export(
            unresolved_df.filter(f"strays <= {CROWD_STRAYS}").unionByName(rebucketed_df)
        )


def _bucket_by_rarest_words(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``bucket``, ``doc_key`` and ``family`` for each text's rarest words within its group (``crowd``).

    This is prefix filtering. Near duplicates share at least a ``similarity`` fraction of each text's words,
    counting repeats. So their rarest shared word and the more frequent words after it make up at least that
    fraction of both texts.
    """
    schema = "doc_key bigint, family bigint, crowd bigint, word bigint"
    words = map_batches(members, method.word_batch, schema)
    entries = materialize(
        project(words, "doc_key", "family", bucket="xxhash64(crowd, word)")
    )
    ranked_df = project(
        with_group_aggregates(entries, ["bucket"], holders="count(*)"),
        "*",
        n_words="count(*) OVER (PARTITION BY doc_key)",
        remaining="row_number() OVER (PARTITION BY doc_key ORDER BY holders DESC, bucket)",
    )
    rarest_words = ranked_df.filter(
        f"holders > 1 AND remaining >= {method.similarity} * n_words - {ROUNDING_TOLERANCE}"
    )
    return rarest_words.select("bucket", "doc_key", "family")


def _find_cross_cluster_pairs(
    unresolved_df: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return candidate pairs not connected by the pivot pass, without self-joining a bucket's largest cluster."""
    minority_members = project(
        unresolved_df.filter("family != largest"),
        "bucket",
        stray="struct(doc_key, family, n_words, sketch)",
    )
    pairs = salted_join(unresolved_df, minority_members, ["bucket"]).filter(
        f"""(family = largest OR family < stray.family)
        AND least(n_words, stray.n_words) >= {method.similarity} * greatest(n_words, stray.n_words)
        AND size(array_intersect(sketch, stray.sketch)) >= {method.min_agreement}"""
    )
    return project(
        pairs, a="least(doc_key, stray.doc_key)", b="greatest(doc_key, stray.doc_key)"
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    pairs = materialize(candidates.distinct())
    for side in "ab":
        pairs = salted_join(pairs, texts.toDF(side, f"{side}_text"), [side])
    return map_batches(
        pairs, method.verify_batch, "a bigint, b bigint", 2 * BATCH_BYTES
    )
