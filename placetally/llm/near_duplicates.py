"""Near-duplicate grouping by connected components of the document similarity graph.

A component only needs enough edges to stay connected, so it is never expanded into all pairs. Edges to hubs form
the initial components. The full join then runs only across components to recover any missing connections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm.similarity_join import SimilarityJoin
from placetally.plans.graphs import connected_components
from placetally.plans.joins import Lookup, with_group_totals
from placetally.plans.lineage import (
    materialize,
    releasing_tables,
    materialize_as_parquet,
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    heavy_key_threshold: int | None = None,
) -> DataFrame:
    """Group documents into connected components using the edges from a ``SimilarityJoin`` with these settings.

    Returns one row per input row, with ``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest id).
    Null texts and texts with no words have no shingles and form singleton groups. Rows with a null id are dropped,
    and rows that share an id belong to the same group. Empty input returns an empty DataFrame.
    """
    similarity_join = SimilarityJoin(
        docs, shingle_words, min_similarity, heavy_key_threshold
    )
    initial_edges = similarity_join.copies.union(similarity_join.links_to_hubs()).drop(
        "similarity"
    )
    components = materialize_as_parquet(
        connected_components(initial_edges.toDF("node", "neighbour"))
    )
    components = _merged(
        components,
        bridges=materialize_as_parquet(similarity_join.links_between(components)),
    )
    labels = with_group_totals(
        components, ["component"], F.min("node").alias("component_id")
    )
    return similarity_join.sizes.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each group from ``group_near_duplicates``.

    All columns are preserved. Ties on id are broken by the lowest row hash. Rows with a null id are dropped.
    """
    with releasing_tables():
        groups = group_near_duplicates(docs, shingle_words, min_similarity)
        id_counts = groups.groupBy(
            "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
        ).count()
        duplicate_ids = materialize(
            id_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
        )
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = Lookup(duplicate_ids, ["doc_id"], skewed=False).attach_sparse(
        keyed_docs, "anti"
    )
    if not duplicate_ids.filter("stays").isEmpty():
        tied_docs = Lookup(
            duplicate_ids.filter("stays"), ["doc_id"], skewed=False
        ).attach_sparse(keyed_docs, "semi")
        deduplicated = deduplicated.union(
            tied_docs.groupBy("doc_id").agg(
                F.min_by("row", F.xxhash64(F.to_json("row")))
            )
        )
    return deduplicated.select("row.*")


def _merged(components: DataFrame, bridges: DataFrame) -> DataFrame:
    """Merge components connected by the edges in ``bridges``, and return the updated (``node``, ``component``) rows."""
    if bridges.isEmpty():
        return components
    endpoints = bridges.select(
        F.struct("*").alias("bridge"),
        F.explode(F.array("doc_id", "other_id")).alias("node"),
    )
    endpoints = (
        Lookup(components, ["node"])
        .attach(endpoints, "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_edges = endpoints.groupBy("bridge").agg(
        F.min("component").alias("node"), F.max("component").alias("neighbour")
    )
    component_mapping = materialize(
        connected_components(component_edges.drop("bridge"))
    )
    relabelled = Lookup(
        component_mapping.toDF("component", "merged"), ["component"]
    ).attach(components, "left")
    relabelled = relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabelled.unionByName(component_mapping).distinct()
