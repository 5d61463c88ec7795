"""Separate weighted sets that cannot be similar, without pairwise comparisons (a prefix filter; Xiao et al., 2008).

Sets with total weights `a` and `b` reach a weighted Jaccard similarity `t` only if they overlap by at least
`(a + b) * t / (1 + t)`. With keys in one global order, rarest first, that overlap lies at and after the first key the
two share. A set's suffix weight at a key therefore gives an upper bound, `room`, on the total weight of a set it can
first match there. The lighter set of a similar pair is within its own bound, and the lightest such set at a key is the
key's anchor. The anchor is within the bounds of both sets of the pair, so linking each set to the anchors within its
bound never separates a similar pair.

Texts that only share a passage, or are heavy edits of one original, exhaust the bound on their unique keys and are
not linked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.functions.values import literal, named
from wardlight.llm.linking import connected_components
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.sources.scratch import stored

ENTRIES_SCHEMA = "id long, key long, weight double, total double"


def partition_sets(entries: DataFrame, threshold: float) -> DataFrame:
    """Assign each `id` a `part`, such that ids with a similarity of at least the threshold are in the same part.

    `entries` has one row per set and key, with the key's weight and the set's `total`. A part is identified by its
    smallest id, and ids with no possible match may be omitted. `centrality` increases with a set's cosine similarity
    to the sum of all sets. The cost is linear in the number of entries, regardless of how many sets share a key.
    """
    key_counts = stored(
        entries.groupBy("key").agg(*named(sets="count(*)")).filter("sets > 1")
    )
    shared_entries = join_salted(
        entries, key_counts, "key", "id", select_hot_keys(key_counts, "key", "sets")
    )
    suffix_window = (
        "OVER (PARTITION BY id ORDER BY sets DESC, key ROWS UNBOUNDED PRECEDING)"
    )
    prefixes = shared_entries.select(
        "id",
        "key",
        "total",
        *named(
            room=f"sum(weight) {suffix_window} * {literal((1 + threshold) / threshold)} - total",
            centrality=f"sum(weight * sets) {suffix_window} / sqrt(total)",
        ),
    )
    prefixes = stored(prefixes.filter(f"room >= {literal(threshold)} * total"))

    anchor_expr = "min(struct(total, id)) FILTER (WHERE room >= total)"
    anchors = stored(
        prefixes.groupBy("key")
        .agg(*named(sets="count(*)", anchor=anchor_expr))
        .filter("sets > 1")
    )
    matches = join_salted(
        prefixes, anchors, "key", "id", select_hot_keys(anchors, "key", "sets")
    ).filter("room >= anchor.total")
    links = stored(
        matches.groupBy("id", *named(root="anchor.id")).agg(
            *named(centrality="max(centrality)")
        )
    )
    linked_ids = links.groupBy("id").agg(*named(centrality="max(centrality)"))
    return linked_ids.join(connected_components(links), "id", "left").selectExpr(
        "id", "coalesce(root, id) AS part", "centrality"
    )
