"""Similarity linking within groups of any size, and connected components over the resulting links."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import named
from wardlight.llm.batches import map_rows, chunk_by_size
from wardlight.llm.sampling import uniform
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.sources.scratch import stored

LINKS_PER_TASK = 250_000


@dataclass(frozen=True)
class Similarity:
    """A pairwise similarity test.

    `prepare` decodes a batch of member payloads, and `between` returns a boolean matrix of the similar pairs
    between two lists of decoded members.
    """

    prepare: Callable[[Sequence[bytes]], Sequence]
    between: Callable[[Sequence, Sequence], np.ndarray]

    def within_blocks(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Link similar members within each block, and flag those in the same component as the pivot."""
        for (group, _), block in groupby(rows, itemgetter(0, 1)):
            _, _, ids, loads, payloads, pivots, replica_flags, split_flags = zip(
                *block, strict=True
            )
            members = self.prepare(payloads)
            adjacency = self.between(members, members)
            roots = _component_roots(ids, adjacency)
            degrees = (adjacency.sum(axis=1) - 1).tolist()
            pivot_root = roots[ids.index(pivots[0])]
            for member in zip(
                ids, roots, degrees, loads, payloads, replica_flags, strict=True
            ):
                member_id, root, degree, load, payload, is_replica = member
                output_payload = payload if split_flags[0] and not is_replica else None
                yield group, member_id, root, (
                    0 if is_replica else degree
                ), root == pivot_root, load, output_payload

    def across_blocks(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """For each block pair, link members of the first block to similar members of the second."""
        for (_, first_block, second_block), pair_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            _, _, _, blocks, ids, payloads = zip(*pair_rows, strict=True)
            members = self.prepare(payloads)
            split_idx = blocks.count(first_block)
            if first_block == second_block:
                adjacency = self.between(members, members)
            elif 0 < split_idx < len(ids):
                adjacency = np.zeros((len(ids), len(ids)), bool)
                adjacency[:split_idx, split_idx:] = self.between(
                    members[:split_idx], members[split_idx:]
                )
                adjacency |= adjacency.T
            else:
                continue
            yield from (
                link
                for link in zip(ids, _component_roots(ids, adjacency), strict=True)
                if link[0] != link[1]
            )


def _component_roots(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the smallest id in each member's connected component, given a symmetric adjacency matrix."""
    roots = [0] * len(ids)
    unvisited = np.ones(len(ids), bool)
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        if unvisited[start]:
            unvisited[start], queue = False, [start]
            for member in queue:
                roots[member] = ids[start]
                neighbors = np.flatnonzero(adjacency[member] & unvisited)
                unvisited[neighbors] = False
                queue.extend(neighbors.tolist())
    return roots


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *secondary_sort_keys: str
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *secondary_sort_keys)


def link_similar(
    members: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links from `id` to `root` with the same connected components as the similar pairs within each group.

    `members` has one row of `group`, `id`, `load` and `centrality` per membership, and `payloads` has the `payload`
    for each `id`. A block is the data that fits in one task's memory, and `load` is the fraction of a block that a
    member may use. The full set of similar pairs is never emitted. `partners` is the number of similar members in
    an id's own block.

    Each group is hash-partitioned into blocks, and its most central member, the pivot, is replicated to every block.
    Members connected to the pivot form the core and need no further comparison with each other, so a group of
    duplicates is resolved in linear time. The remaining members, the outliers, are then compared with the whole
    group, one pair of blocks at a time.
    """
    groups_df = members.groupBy("group").agg(
        *named(size="count(*)", load="sum(load)", roster="sum(hash(id))"),
        F.max_by("id", F.col("centrality") + uniform(0, "id")).alias("pivot"),
    )
    # Deduplicate groups that have the same members.
    groups_df = stored(
        groups_df.filter("size > 1")
        .groupBy("roster", "size", "pivot")
        .agg(*named(group="min(group)", blocks="int(least(size, ceil(min(load))))"))
        .drop("roster")
    )
    joined_df = join_salted(
        members, groups_df, "group", "id", select_hot_keys(groups_df, "group", "size")
    ).join(payloads, "id")
    blocked_df = joined_df.selectExpr(
        "*", "int(pmod(xxhash64(id, group), blocks)) AS home"
    ).selectExpr(
        "*", "explode(if(id = pivot, sequence(0, blocks - 1), array(home))) AS block"
    )
    blocked_df = blocked_df.selectExpr(
        "group",
        "block",
        "id",
        "load",
        "payload",
        "pivot",
        "block != home AS guest",
        "blocks > 1 AS split",
    )
    compared_df = stored(
        map_rows(
            _repartition_and_sort(blocked_df, ["group", "block"]),
            similarity.within_blocks,
            "group long, id long, root long, partners long, core boolean, load double, payload binary",
        )
    )
    links_df = compared_df.filter("partners > 0 OR id != root").select(
        "id", "root", "partners"
    )
    multi_block_df = compared_df.filter("payload IS NOT NULL")
    if multi_block_df.filter("NOT core").isEmpty():
        return links_df
    return links_df.unionByName(
        stored(_link_outliers(multi_block_df, similarity)).selectExpr(
            "*", "0L AS partners"
        )
    )


def _link_outliers(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each outlier block with itself and all later blocks. Outlier blocks are numbered before core blocks."""
    block_count_sql = "int(least(count_if({0}), ceil(sum(if({0}, load, 0)))))".format
    groups_df = members.groupBy("group").agg(
        *named(
            size="count(*)",
            strays=block_count_sql("NOT core"),
            cores=block_count_sql("core"),
        )
    )
    groups_df = groups_df.filter("strays > 0")
    blocked_df = join_salted(
        members, groups_df, "group", "id", select_hot_keys(groups_df, "group", "size")
    ).selectExpr(
        "*",
        "int(if(core, strays + pmod(xxhash64(group, id), cores), pmod(xxhash64(group, id), strays))) AS block",
    )
    block_pairs_df = blocked_df.selectExpr(
        "*", "explode(sequence(0, strays + if(core, 0, cores) - 1)) AS other"
    ).selectExpr(
        "group",
        "least(block, other) AS first",
        "greatest(block, other) AS second",
        "block",
        "id",
        "payload",
    )
    block_pairs_df = _repartition_and_sort(
        block_pairs_df, ["group", "first", "second"], "block"
    )
    return map_rows(block_pairs_df, similarity.across_blocks, "id long, root long")


def _contract_edges(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Use union-find to reduce each connected component to a star graph centered on its smallest node."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return [(node, find_root(node)) for node in parents]


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each linked `id` with the smallest id in its component as `root`. Roots have no row of their own.

    Each iteration contracts the edges locally within each task, then applies a large-star and a small-star step
    (Kiveris et al., 2014), until every component is a star. The number of iterations is logarithmic in the length of
    the longest path. No step increases the number of edges, and intermediate results are materialized.
    """

    def contract_partition(edges: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunk_by_size(edges, lambda _: 1, links_per_task):
            yield from _contract_edges(chunk)

    edges_df = links.filter("id != root").selectExpr(
        "greatest(id, root) AS high", "least(id, root) AS low"
    )
    num_partitions = edges_df.count() // links_per_task + 1
    while True:
        edges_df = stored(
            map_rows(
                edges_df.distinct().coalesce(num_partitions),
                contract_partition,
                "high long, low long",
            )
        )
        endpoints_df = edges_df.selectExpr(
            "inline(array(struct(high AS node, low AS least), struct(low AS node, low AS least)))"
        )
        nodes_df = stored(
            endpoints_df.groupBy("node").agg(
                *named(least="min(least)", degree="count(*)")
            )
        )
        if nodes_df.filter("least < node AND degree > 1").isEmpty():
            return edges_df.selectExpr("high AS id", "low AS root")

        # Large-star: connect each node's larger neighbors to the smallest node in its neighborhood.
        larger_neighbors_df = edges_df.selectExpr("low AS node", "high")
        large_star_df = join_salted(
            larger_neighbors_df,
            nodes_df,
            "node",
            "high",
            select_hot_keys(nodes_df, "node", "degree"),
        )
        large_star_df = stored(
            large_star_df.selectExpr("high AS node", "least AS low").distinct()
        )
        # Small-star: connect each node and its smaller neighbors to the smallest of those neighbors.
        nodes_df = large_star_df.groupBy("node").agg(
            *named(least="min(low)", degree="count(*)")
        )
        edges_df = join_salted(
            large_star_df,
            nodes_df,
            "node",
            "low",
            select_hot_keys(nodes_df, "node", "degree"),
        ).selectExpr("if(low = least, node, low) AS high", "least AS low")
