"""PageRank and connected components on the user mention graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.text import mentions
from placetally.operators.posts import filter_posts_with_user, filter_countable_posts
from placetally.plans.graphs import connected_components, page_rank
from placetally.plans.joins import Lookup, join_lookup
from placetally.plans.lineage import materialize
from placetally.plans.ranking import top_name_by_count


def _extract_mention_edges(posts: DataFrame) -> DataFrame:
    edges = filter_posts_with_user(posts).select(
        F.col("user_name").alias("source"), F.explode(mentions("msg")).alias("target")
    )
    return edges.filter(F.col("source") != F.col("target"))


def compute_pagerank(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every account in the mention graph. Duplicate edges count once."""
    return page_rank(
        _extract_mention_edges(posts).distinct(), iterations, damping
    ).toDF("user_name", "mentioned_by", "score")


def find_mutual_mention_components(posts: DataFrame) -> DataFrame:
    """Return each ``user_name`` in the mutual-mention graph with its connected component id (``circle``)."""
    endpoint_cols = ("source", "target")
    mutual_edges = (
        _extract_mention_edges(posts)
        .withColumn("ascending", F.col("source") < F.col("target"))
        .groupBy(
            F.least(*endpoint_cols).alias("node"),
            F.greatest(*endpoint_cols).alias("neighbour"),
        )
        .agg((F.min("ascending") != F.max("ascending")).alias("both_ways"))
        .filter("both_ways")
    )
    return connected_components(mutual_edges).toDF("user_name", "circle")


def summarise_components(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each member with its component's size, smallest user name and most frequent posting place."""
    members = materialize(members)
    user_place_counts = materialize(
        filter_countable_posts(posts)
        .groupBy("user_name", "place")
        .agg(F.count("*").alias("posts"))
    )
    main_places = (
        Lookup(members, ["user_name"])
        .attach(user_place_counts)
        .groupBy("circle", "place")
        .agg(F.sum("posts").alias("posts"))
        .groupBy("circle")
        .agg(top_name_by_count("place", "posts").alias("main_place"))
    )
    component_stats = (
        members.groupBy("circle")
        .agg(F.min("user_name").alias("group_name"), F.count("*").alias("group_size"))
        .join(main_places, "circle", "left")
    )
    return join_lookup(members, component_stats, ["circle"]).drop("circle")
