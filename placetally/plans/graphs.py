"""Connected components, ancestor traversal and PageRank, implemented as iterative joins."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.plans.joins import Lookup, join_lookup
from placetally.plans.lineage import (
    materialize,
    releasing_tables,
    materialize_as_parquet,
)
from placetally.plans.skew import SHARDS, HotKeys, replicate_per_shard, shard_rows

_EDGE_COLUMNS = ("node", "neighbour")
# Edge rows are narrow, so each task processes several shards.
_EDGE_SHARDS_PER_TASK = 5
# Each self-join extends the paths by the length they had at the start of the iteration.
_JOINS_PER_ITERATION = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the undirected edges (``node``, ``neighbour``) with its ``component``.

    The label is an arbitrary node of the component. Each iteration relabels every node with the lowest-hashing
    node among itself and its neighbours, until no edges remain. This is randomised contraction (Boegeholz,
    Brand and Todor, 2020): the graph shrinks geometrically, so even a chain takes few iterations.
    Each hash seed is used for two consecutive iterations, which is enough to contract a star of any size.
    """
    with releasing_tables():
        contractions = _compute_contractions(edges)
    labels = (
        contractions.pop()
        if contractions
        else _canonicalize_edges(edges).limit(0).toDF("node", "component")
    )
    for contraction in reversed(contractions):
        labels = join_lookup(
            contraction, labels.toDF("component", "final"), ["component"], "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _compute_contractions(edges: DataFrame) -> list[DataFrame]:
    """Return a materialized ``node`` to ``component`` mapping per iteration, for nodes that still had an edge."""
    edges = materialize_as_parquet(_canonicalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        contractions.append(
            materialize(_min_hash_neighbours(edges, seed=len(contractions) // 2))
        )
        label_lookup = Lookup(contractions[-1], ["node"])
        # The old label keeps rows distinct, so a high-degree node's edges can be salted across shards.
        partly_relabelled = (
            label_lookup.attach(edges)
            .select("neighbour", "component", "node")
            .toDF("node", "renamed", "old")
        )
        edges = materialize_as_parquet(
            _canonicalize_edges(
                label_lookup.attach(partly_relabelled)
                .select("renamed", "component")
                .toDF(*_EDGE_COLUMNS)
            )
        )
    return contractions


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return (
        non_loop_edges.select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hashing node among itself and its neighbours."""

    def hash_node(column_name: str) -> Column:
        return F.xxhash64(F.lit(seed), column_name)

    min_endpoint = F.when(
        hash_node("node") <= hash_node("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    candidates = edges.select(
        min_endpoint.alias("component"),
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", hash_node("component")).alias("component")
    )


def ancestors(parents: DataFrame) -> DataFrame:
    """Return all (``node``, ``ancestor``, ``steps``) rows, given one (``node``, ``parent``) row per node.

    A path ends at a null, unknown or already visited parent, so the nodes of a cycle are
    each other's ancestors but not their own. Path length quadruples with each iteration.
    """
    paths = materialize(
        parents.select(
            "node", F.array("node").alias("walk"), F.col("parent").alias("next")
        )
    )
    while not paths.filter(F.col("next").isNotNull()).isEmpty():
        path_lookup = Lookup(paths.toDF("next", "onward_walk", "onward_next"), ["next"])
        extended_path = F.coalesce(F.array_union("walk", "onward_walk"), "walk")
        next_node = F.when(
            ~F.array_contains(extended_path, F.col("onward_next")), F.col("onward_next")
        )
        for _ in range(_JOINS_PER_ITERATION):
            paths = path_lookup.attach(paths, "left").select(
                "node", extended_path.alias("walk"), next_node.alias("next")
            )
        paths = materialize_as_parquet(paths)
    path_nodes = paths.select("node", F.posexplode("walk").alias("steps", "ancestor"))
    return path_nodes.filter(F.col("steps") > 0).select("node", "ancestor", "steps")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank on distinct (``source``, ``target``) edges, returning ``node``, ``in_degree`` and ``score``.

    A node's score is the sum of its incoming contributions plus a uniform share of the undistributed rank.
    Edges are shuffled once into bounded adjacency lists; after that, only scores are shuffled.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    edges = materialize(edges)
    nodes = materialize(_in_degrees(edges))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))

    with_shards = HotKeys(edges, ["source"]).with_shards
    num_partitions = max(
        _count_edge_partitions(edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    adjacency_lists = _build_adjacency_lists(
        with_shards(edges), num_partitions
    ).persist()
    sources = adjacency_lists.withColumn("received", F.lit(0.0))
    base_score = 1 / node_count
    try:
        for _ in range(iterations):
            contribution = (
                damping * (F.col("received") + base_score) / F.col("out_degree")
            )
            contributions = sources.select(
                F.explode("targets").alias("node"), contribution.alias("share")
            )
            incoming_scores = materialize(
                contributions.groupBy("node").agg(F.sum("share").alias("received"))
            )
            base_score = (
                1 - incoming_scores.agg(F.sum("received")).first()[0]
            ) / node_count
            replicated_scores = replicate_per_shard(
                with_shards(incoming_scores.withColumnRenamed("node", "source")),
                "shard",
            )
            sources = adjacency_lists.join(
                replicated_scores.hint("shuffle_hash"), ["source", "shard"], "left"
            )
            sources = sources.fillna(0.0, ["received"])
    finally:
        adjacency_lists.unpersist()
    scored = nodes.join(incoming_scores, "node", "left").fillna(0.0, ["received"])
    return scored.select(
        "node", "in_degree", (F.col("received") + base_score).alias("score")
    )


def _count_edge_partitions(edges: DataFrame) -> int:
    """Return the number of partitions needed for the edges."""
    return max(
        math.ceil(
            edges.count() / (_EDGE_SHARDS_PER_TASK * shard_rows(edges.sparkSession))
        ),
        1,
    )


def _in_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end_no", "node")
    )
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end_no") == 1).alias("in_degree")
    )


def _build_adjacency_lists(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Collect ``targets`` per ``source`` and ``shard``, with the source's ``out_degree`` across all shards."""
    out_degrees = edges.groupBy("source", SHARDS).agg(F.count("*").alias("out_degree"))
    return (
        edges.withColumn("shard", F.pmod(F.xxhash64("target"), SHARDS))
        .repartition(num_partitions, "source", "shard")
        .groupBy("source", "shard")
        .agg(F.collect_list("target").alias("targets"))
        .join(
            replicate_per_shard(out_degrees, "shard").hint("shuffle_hash"),
            ["source", "shard"],
        )
    )
