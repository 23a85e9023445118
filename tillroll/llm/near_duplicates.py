"""Cluster near duplicates using SuperMinHash signatures, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes whose signatures match in a band share a bucket. Each node's full shingle set is compared with the hubs it
   shares the most buckets with, and verified edges are merged. A cluster of n near duplicates costs about n checks.
3. A bucket whose members now belong to one component is resolved. The rest get an exact search for edges between
   their components. Bucket sizes are never capped, and no bucket is expanded into all its pairs.

The corpus is read twice. Only the texts of nodes that share a bucket are materialized for verification.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from tillroll.llm.arrays import offsets_to_row_indices
from tillroll.llm.batches import Columns, map_batches
from tillroll.llm.corpus import (
    PassthroughColumns,
    document_key_columns,
    join_one_row_per_key,
    read_corpus,
    text_bytes,
)
from tillroll.llm.superminhash import SimilarityConfig
from tillroll.llm.union_find import union_find
from tillroll.operators.skew import skew_join
from tillroll.operators.top import top_n_per_key
from tillroll.storage.scratch import materialize, scratch_space

_DOCUMENT = ["fingerprint", "id_order"]
_SET = ["set_hash", "set_check"]
_SIGNATURE_SCHEMA = "doc_id long, fingerprint long, id_order long, n_shingles long, set_hash long, set_check long, buckets array<long>"
# Affects performance only: the exact search finds any edges that these hubs miss.
_NUM_INITIAL_HUBS = 2
# Verify all candidates once there are at most this many per index entry, or once a hub round prunes too few.
_CANDIDATES_PER_ENTRY = 2
_WORTH_ANOTHER_ROUND = 0.9

Materializer = Callable[[DataFrame], DataFrame]


def near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its cluster) and ``kept``.

    ``kept`` is true if ``doc_id`` equals ``component_id``. Null text or text without words has no shingles or edges,
    and long text is not truncated. Returns one row per input row, and duplicate rows get the same result. Sharing an
    id doesn't link two texts. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    return _with_group_representative(docs, likeness).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, with all columns. Break id ties by fingerprint."""
    passthrough = PassthroughColumns(docs)
    representatives = _with_group_representative(docs, likeness).select("first.*")
    deduplicated = join_one_row_per_key(
        passthrough.beside(document_key_columns()),
        representatives.select(*_DOCUMENT).distinct(),
        _DOCUMENT,
    )
    return passthrough.restore(deduplicated, [])


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Assign every document to its near-duplicate cluster and flag the one to keep."""
    return near_duplicates(read_corpus(spark, data_dir), SimilarityConfig(percent))


class _ConnectedComponents:
    """Tracks the connected components formed by the edges verified so far, given each node's ``text``."""

    def __init__(
        self, texts: DataFrame, likeness: SimilarityConfig, store: Materializer
    ):
        self.texts = texts
        self._likeness = likeness
        self._store = store
        self.roots: DataFrame | None = None

    def test(self, pairs: DataFrame) -> None:
        """Compare the shingle sets of each node pair ``a``, ``b`` and merge the matches. ``b`` may be a hub."""
        pairs_with_text = pairs
        for endpoint in ("a", "b"):
            pairs_with_text = skew_join(
                pairs_with_text,
                self.texts.select("node", "text").toDF(endpoint, f"text_{endpoint}"),
                endpoint,
                keys_like=pairs,
            )
        edges = self._store(
            map_batches(
                pairs_with_text,
                partial(_verify_pairs, self._likeness),
                "a long, b long",
            )
        )
        self.roots = union_find(
            edges if self.roots is None else edges.union(self.roots)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``component`` of each row's ``node``."""
        return (
            df.join(self.roots, "node", "left")
            .withColumn("component", coalesce("root", "node"))
            .drop("root")
        )


def _with_group_representative(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each row's id and shingle count, with its cluster's representative document as ``first``."""
    texts = docs.select(
        "doc_id",
        text_bytes().alias("text"),
        *(key.alias(name) for name, key in document_key_columns().items()),
    )
    signatures = materialize(
        map_batches(texts, partial(_compute_signatures, likeness), _SIGNATURE_SCHEMA),
        "signed",
    )
    doc_key = struct("id_order", "fingerprint", "doc_id")
    with scratch_space(docs.sparkSession) as store:
        nodes = store(
            signatures.where("n_shingles > 0")
            .groupBy(*_SET)
            .agg(F.min(doc_key).alias("first"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
        hubs = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("hub"), count("*").alias("members")
        )
        members = store(
            skew_join(
                node_buckets, store(hubs.where("members > 1").drop("members")), "bucket"
            )
        )

        candidate_keys = (
            nodes.select("node", "first.*")
            .drop("doc_id")
            .join(members.select("node").distinct(), "node")
        )
        candidate_texts = store(
            join_one_row_per_key(
                texts.drop("doc_id"), candidate_keys, _DOCUMENT
            ).select("node", "text")
        )
        components = _ConnectedComponents(candidate_texts, likeness, store)
        shared_bucket_counts = (
            members.where("node != hub").groupBy("node", "hub").count()
        )
        top_hubs = top_n_per_key(
            shared_bucket_counts, "node", [desc("count"), col("hub")], _NUM_INITIAL_HUBS
        )
        components.test(
            store(top_hubs.select(col("node").alias("a"), col("hub").alias("b")))
        )
        _link_components_in_buckets(members, components, likeness, store)

        linked_nodes = nodes.select("node", "first").join(components.roots, "node")
        node_representatives = skew_join(
            components.roots,
            linked_nodes.groupBy("root").agg(F.min("first").alias("leader")),
            "root",
        )
        representatives = nodes.join(node_representatives, "node", "left").select(
            *_SET, coalesce("leader", "first").alias("first")
        )
        representatives = materialize(representatives, "groups")
    clustered = skew_join(
        signatures.drop("buckets"), representatives, _SET[0], "left", also_on=_SET[1:]
    )
    return clustered.select(
        "doc_id", "n_shingles", coalesce("first", doc_key).alias("first")
    )


def _link_components_in_buckets(
    members: DataFrame,
    components: _ConnectedComponents,
    likeness: SimilarityConfig,
    store: Materializer,
) -> None:
    """Find all cross-component edges among the nodes of buckets that span multiple components.

    Uses prefix and positional filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
    2008) and never generates pairs within a component. While many candidates remain, each shingle's most promising
    node is first verified against the others as a hub, which merges most of them.
    """
    labelled = components.label(members)
    unresolved_buckets = store(_find_cross_component_keys(labelled, "bucket"))
    unresolved_nodes = (
        skew_join(labelled, unresolved_buckets, "bucket", keys_like=members)
        .select("node", "component")
        .distinct()
    )
    components.texts = store(components.texts.join(unresolved_nodes, "node"))
    prefix_index = store(_select_prefix_shingles(components.texts, likeness, store))
    prev_n_candidates = math.inf

    while n_entries := prefix_index.count():
        prefix_index = store(components.label(prefix_index.drop("component")))
        candidate_entries = store(_find_candidate_entries(prefix_index))
        (n_candidates,) = candidate_entries.agg(
            coalesce(F.sum("partners"), lit(0))
        ).first()
        if not n_candidates:
            return
        if (
            n_candidates <= _CANDIDATES_PER_ENTRY * n_entries
            or n_candidates > _WORTH_ANOTHER_ROUND * prev_n_candidates
        ):
            partners = prefix_index.select(
                "shingle",
                col("size").alias("partner_size"),
                struct("*").alias("partner"),
            )
            components.test(
                store(
                    _generate_candidate_pairs(
                        skew_join(
                            candidate_entries,
                            partners,
                            "shingle",
                            also_on=["partner_size"],
                        )
                    )
                )
            )
            return
        hub_priority = struct(
            (col("reach") - col("size")).alias("slack"),
            "node",
            "size",
            "reach",
            "component",
        )
        with_hub = skew_join(
            prefix_index,
            prefix_index.groupBy("shingle").agg(F.max(hub_priority).alias("partner")),
            "shingle",
        )
        components.test(store(_generate_candidate_pairs(with_hub)))
        prefix_index = with_hub.where("node != partner.node").drop("partner")
        prev_n_candidates = n_candidates


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one component, with their row count as ``holders``."""
    spans_components = (F.min("component") != F.max("component")).alias("spread")
    return (
        df.groupBy(key)
        .agg(count("*").alias("holders"), spans_components)
        .where("spread")
        .drop("spread")
    )


def _select_prefix_shingles(
    texts: DataFrame, likeness: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Build the prefix index: shingles that could be the rarest one a node shares with a match in another component.

    The overlap is then at most ``left``, the number of shingles from this one on, so the match can have at most
    ``reach`` shingles. A node with a lot of unique text gets no index entry, however common its boilerplate is.
    """
    schema = "node long, component long, size long, shingle long"
    shingles = store(map_batches(texts, partial(_explode_shingles, likeness), schema))
    shared_shingles = skew_join(
        shingles.drop("component"),
        store(_find_cross_component_keys(shingles, "shingle")),
        "shingle",
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    max_partner_size = expr(
        f"left * {100 + likeness.percent} div {likeness.percent} - size"
    )
    return (
        shared_shingles.withColumn("left", max_overlap)
        .where(100 * col("left") >= likeness.percent * col("size"))
        .select("node", "shingle", "size", max_partner_size.alias("reach"))
    )


def _find_candidate_entries(prefix_index: DataFrame) -> DataFrame:
    """Return the entries outside their shingle's largest component, with a ``partners`` count per compatible size."""
    component_counts = prefix_index.groupBy("shingle", "component").count()
    largest_components = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component")).component.alias("largest")
    )
    size_stats = prefix_index.groupBy("shingle", col("size").alias("partner_size")).agg(
        F.max("reach").alias("partner_reach"), count("*").alias("partners")
    )
    return (
        skew_join(
            prefix_index, size_stats.join(largest_components, "shingle"), "shingle"
        )
        .where(
            "component != largest AND partner_size <= reach AND size <= partner_reach"
        )
        .drop("largest", "partner_reach")
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return the distinct cross-component pairs of a node and its ``partner`` that satisfy both size limits."""
    candidates = entries.where(
        "component != partner.component AND partner.size <= reach AND size <= partner.reach"
    )
    return candidates.select(
        col("node").alias("a"), col("partner.node").alias("b")
    ).distinct()


def _compute_signatures(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = likeness.shingle_sets(batch["text"])
    digests = [xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)]
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    return {
        **{name: batch[name] for name in ("doc_id", *_DOCUMENT)},
        "n_shingles": np.diff(offsets),
        "set_hash": digest_halves[0::2],
        "set_check": digest_halves[1::2],
        "buckets": pa.FixedSizeListArray.from_arrays(
            likeness.buckets(shingles, offsets).ravel(), likeness.bands
        ),
    }


def _verify_pairs(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    is_match = likeness.are_alike(batch["text_a"], batch["text_b"])
    return {endpoint: batch[endpoint].filter(is_match) for endpoint in ("a", "b")}


def _explode_shingles(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = likeness.shingle_sets(batch["text"])
    row_indices = offsets_to_row_indices(offsets)
    return {
        **{name: batch[name].take(row_indices) for name in ("node", "component")},
        "size": np.diff(offsets)[row_indices],
        "shingle": shingles.view(np.int64),
    }
