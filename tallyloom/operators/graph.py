"""Iterative algorithms on bipartite graphs whose edges link a member to a shared entity.

Members are connected when they share an entity such as a device, an album or a film. These
member-to-member edges are never materialized, since an entity with n members would produce n^2 of
them; values are propagated through the entity instead. Each iteration is written to the shared
checkpoint directory, so query plans stay short and a lost executor costs only one iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.sources.scratch import (
    Workspace,
    cached,
    checkpoint,
    materialize,
    create_scratch_folder,
)

NEIGHBOURS_PER_SHARD = 10_000


def _select_memberships(
    rows: DataFrame, member_column: str, shared_column: str
) -> DataFrame:
    memberships_df = rows.select(
        F.col(member_column).alias("member"), F.col(shared_column).alias("shared")
    )
    return memberships_df.where(
        F.col("member").isNotNull() & F.col("shared").isNotNull()
    )


def _with_min_member(memberships_df: DataFrame) -> DataFrame:
    """Keep entities with multiple members and add their minimum member as ``leader``."""
    leaders_df = (
        memberships_df.groupBy("shared")
        .agg(F.min("member").alias("leader"), F.max("member").alias("last"))
        .where(F.col("leader") != F.col("last"))
    )
    return join_lookup(memberships_df, leaders_df.drop("last"), ["shared"])


def connected_components(
    rows: DataFrame, member_column: str, shared_column: str
) -> DataFrame:
    """Label each connected member with a ``component`` ID, which is a member of that component.

    Isolated members are omitted.
    """
    star_edges_df = _with_min_member(
        _select_memberships(rows, member_column, shared_column)
    )
    return connected_components_from_edges(star_edges_df, "member", "leader").toDF(
        member_column, "component"
    )


def connected_components_from_edges(
    input_df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component`` ID, which is a node of that component.

    Each iteration contracts every node into the lowest-hash node that any task finds connected to
    it. Even if each task saw only single edges, this would shrink any graph by a constant factor in
    expectation (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), so
    long chains need a logarithmic number of iterations at worst.
    """

    def resolve_parents(later_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
        return earlier_df.join(
            later_df.toDF("parent", "root"), "parent", "left"
        ).select("node", F.coalesce("root", "parent").alias("parent"))

    contractions = []
    with Workspace() as workspace:
        edges = workspace.store(_distinct_edges(input_df, src_column, dst_column))
        while not edges.isEmpty():
            parents_df = materialize(_lowest_connected(edges, seed=len(contractions)))
            contractions.append(parents_df)
            relabelled_df = edges.join(parents_df.toDF("a", "new_a"), "a")
            relabelled_df = relabelled_df.join(parents_df.toDF("b", "new_b"), "b")
            edges = workspace.replace(
                edges, _distinct_edges(relabelled_df, "new_a", "new_b")
            )
    labels_df = (
        reduce(resolve_parents, reversed(contractions))
        if contractions
        else input_df.select(src_column, dst_column).limit(0)
    )
    return labels_df.toDF("node", "component")


def _distinct_edges(rows: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    endpoints = F.least(src_column, dst_column).alias("a"), F.greatest(
        src_column, dst_column
    ).alias("b")
    return (
        rows.where(F.col(src_column) != F.col(dst_column)).select(*endpoints).distinct()
    )


def _lowest_connected(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash ``parent`` connected to it within any one edge batch."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = pd.concat([batch.a, batch.b], ignore_index=True)
            hashes = pd.concat([batch.rank_a, batch.rank_b], ignore_index=True)
            nodes = pd.Index(endpoints[hashes.argsort()]).drop_duplicates()
            a = nodes.get_indexer(batch.a)
            b = nodes.get_indexer(batch.b)
            # Union-find over nodes indexed in hash order: attach each edge's higher root to its
            # lower one and compress paths, until both endpoints of every edge share a root.
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"a": nodes, "b": nodes[root]})

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    return (
        edges.withColumns({"rank_a": hash_node("a"), "rank_b": hash_node("b")})
        .mapInPandas(find_local_roots, edges.schema)
        .groupBy(F.col("a").alias("node"))
        .agg(F.min_by("b", hash_node("b")).alias("parent"))
    )


def nearest_seeds(
    rows: DataFrame, member_column: str, shared_column: str, seeds_df: DataFrame
) -> DataFrame:
    """Return each member reachable from ``seeds_df`` with its nearest ``seed`` and ``hops`` to it.

    Ties go to the smallest seed. This is a multi-source breadth-first search with one iteration per
    hop. Edges are undirected, so an iteration can only revisit members of the previous two levels.
    The adjacency lists are partitioned once and cached; only the frontier is shuffled.
    """
    spark = rows.sparkSession
    levels_folder = create_scratch_folder(rows.sparkSession)
    start_df = seeds_df.select(
        F.col(member_column).alias("node"), F.col(member_column).alias("seed")
    ).distinct()

    def materialize_level(level_df: DataFrame, hops: int) -> DataFrame:
        folder = levels_folder / f"hops={hops}"
        level_df.write.parquet(folder.uri)
        return spark.read.schema(start_df.schema).parquet(folder.pattern)

    with Workspace() as workspace:
        connected_df = _with_min_member(
            _select_memberships(rows, member_column, shared_column)
        )
        memberships_df = workspace.store(
            connected_df.select("member", "shared").distinct()
        )
        with (
            cached(_build_adjacency_lists(memberships_df)) as forward_df,
            cached(
                _build_adjacency_lists(memberships_df.select("shared", "member"))
            ) as reverse_df,
        ):
            hot_members_df, hot_shared_df = (
                workspace.store(_get_last_shards(df)) for df in (forward_df, reverse_df)
            )
            recent_levels = [materialize_level(start_df, 0)]
            for hops in count(1):
                reached_df = _propagate_seeds(
                    _propagate_seeds(recent_levels[-1], forward_df, hot_members_df),
                    reverse_df,
                    hot_shared_df,
                )
                frontier_df = reached_df.join(
                    reduce(DataFrame.union, recent_levels), "node", "left_anti"
                )
                recent_levels = [
                    recent_levels[-1],
                    materialize_level(frontier_df, hops),
                ]
                if recent_levels[-1].isEmpty():
                    break
    visited_df = spark.read.schema(f"{start_df.schema.toDDL()}, hops int").parquet(
        levels_folder.pattern
    )
    return visited_df.select(F.col("node").alias(member_column), "hops", "seed")


def _get_last_shards(neighbour_lists: DataFrame) -> DataFrame:
    """Return the ``last_shard`` of each ``node`` that has multiple shards."""
    salted_df = neighbour_lists.where(F.col("shard") > 0)
    return salted_df.groupBy("node").agg(F.max("shard").alias("last_shard"))


def _propagate_seeds(
    frontier_df: DataFrame, neighbour_lists: DataFrame, last_shards_df: DataFrame
) -> DataFrame:
    """Return each neighbour of the frontier with the minimum ``seed`` propagated to it."""
    shards = F.sequence(F.lit(0), F.coalesce("last_shard", F.lit(0)))
    per_shard_df = frontier_df.join(last_shards_df, "node", "left").withColumn(
        "shard", F.explode(shards)
    )
    messages_df = neighbour_lists.join(per_shard_df.hint("merge"), ["node", "shard"])
    neighbours_df = messages_df.select(F.explode("neighbours").alias("node"), "seed")
    return neighbours_df.groupBy("node").agg(F.min("seed").alias("seed"))


def page_rank(
    rows: DataFrame,
    member_column: str,
    shared_column: str,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each member's ``degree`` and PageRank ``score``, normalized to a mean score of 1.

    With probability ``damping`` the random walk moves from a member to one of its shared entities
    and then to one of that entity's members; otherwise it teleports to a random member. Iteration
    stops when no residual exceeds ``tolerance`` times the teleport probability, which bounds the
    relative error of every score by ``tolerance``.

    The eigenvalues of this walk lie between 0 and 1, so Chebyshev acceleration applies. It needs
    far fewer iterations than plain power iteration. The adjacency lists are partitioned once and
    cached; only scores are shuffled.
    """
    memberships_df = materialize(
        _select_memberships(rows, member_column, shared_column).distinct()
    )
    degrees_df = memberships_df.groupBy(F.col("member").alias("node")).agg(
        F.count("*").alias("degree")
    )
    teleport_prob = 1 - damping
    # Without teleportation, scores would be proportional to degree, so that is a good initial guess.
    initial_score = (
        teleport_prob
        + damping * F.col("degree") / degrees_df.agg(F.avg("degree")).scalar()
    )
    state_df = checkpoint(
        degrees_df.withColumns({"score": initial_score, "step": F.lit(0.0)})
    )
    residual = teleport_prob + damping * F.sum("inflow") - F.max("score")
    with (
        cached(_build_adjacency_lists(memberships_df)) as forward_df,
        cached(
            _build_adjacency_lists(memberships_df.select("shared", "member"))
        ) as reverse_df,
    ):
        for momentum, gain in _chebyshev_weights(lowest=teleport_prob, highest=1.0):
            shared_scores_df = (
                _distribute_scores(state_df, forward_df)
                .groupBy("node")
                .agg(F.count("*").alias("degree"), F.sum("inflow").alias("score"))
            )
            step = momentum * F.max("step") + gain * residual
            state_df = checkpoint(
                _distribute_scores(shared_scores_df, reverse_df)
                .unionByName(state_df, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("degree").alias("degree"),
                    (F.max("score") + step).alias("score"),
                    step.alias("step"),
                    residual.alias("residual"),
                )
            )
            if state_df.where(F.abs("residual") > tolerance * teleport_prob).isEmpty():
                break
    # The error bound holds for the scores before the last step, and one power iteration from them.
    score = F.col("score") - F.col("step") + F.col("residual")
    return state_df.select(
        F.col("node").alias(member_column), "degree", score.alias("score")
    )


def _shard_count() -> Column:
    return F.ceil(F.col("degree") / NEIGHBOURS_PER_SHARD)


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect each node's neighbours, salting high-degree nodes into multiple shards.

    Cached partitions are not coalesced, so the partition count is set to the number of edge files.
    """
    edges = edges.toDF("node", "neighbour")
    degrees_df = edges.groupBy("node").agg(F.count("*").alias("degree"))
    shard = F.coalesce(F.pmod(F.xxhash64("neighbour"), _shard_count()), F.lit(0))
    return (
        join_lookup(edges, degrees_df.where(_shard_count() > 1), ["node"], "left")
        .withColumn("shard", shard)
        .repartition(max(1, len(edges.inputFiles())), "node", "shard")
        .groupBy("node", "shard")
        .agg(F.collect_list("neighbour").alias("neighbours"))
        .sortWithinPartitions("node", "shard")
    )


def _distribute_scores(scores: DataFrame, neighbour_lists: DataFrame) -> DataFrame:
    """Split every node's score evenly among its neighbours, as their ``inflow``."""
    per_shard_df = scores.select(
        "node",
        F.explode(F.sequence(F.lit(0), _shard_count() - 1)).alias("shard"),
        (F.col("score") / F.col("degree")).alias("inflow"),
    )
    messages_df = neighbour_lists.join(per_shard_df.hint("merge"), ["node", "shard"])
    return messages_df.select(F.explode("neighbours").alias("node"), "inflow")


def _chebyshev_weights(lowest: float, highest: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's previous-step and residual weights for the given eigenvalue bounds."""
    centre = (highest + lowest) / 2
    radius = (highest - lowest) / 2
    yield 0.0, 1 / centre
    gain = 2 / centre
    while True:
        gain = 1 / (centre - gain * radius**2 / 4)
        yield centre * gain - 1, gain
