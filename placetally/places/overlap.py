"""Find pairs of places with overlapping audiences. Overlap is the Jaccard similarity of their user sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.text import digest
from placetally.operators.posts import (
    filter_posts_with_user,
    filter_countable_posts,
    with_normalized_place,
)
from placetally.plans.joins import Lookup, join_lookup, join_salted, with_group_totals
from placetally.plans.lineage import materialize

# The candidate join can have a high fan-out, so its shards are kept small.
_PROBES_PER_SHARD = 256
_TOLERANCE = 1e-9


def compute_audience_overlaps(
    posts: DataFrame, min_overlap: float = 0.1, min_users: int = 5
) -> DataFrame:
    """Return normalized place pairs with at least ``min_users`` users each and overlap of at least ``min_overlap``.

    Shared users are counted for every candidate pair, so ``overlap_estimate`` is exact at any size. Places and
    users are joined by their digests.
    """
    place_users = with_normalized_place(
        filter_posts_with_user(filter_countable_posts(posts))
    ).select("folded_place", digest("user_name").alias("user_name"))
    members = materialize(
        place_users.distinct().withColumn("place", digest("folded_place"))
    )
    audiences = members.groupBy("place", "folded_place").agg(
        F.count("*").alias("users")
    )
    audiences = materialize(audiences.filter(F.col("users") >= min_users))
    members_with_size = Lookup(audiences.drop("folded_place"), ["place"]).attach(
        members.drop("folded_place")
    )

    pairs = _with_shared_users(
        find_candidate_pairs(members_with_size, min_overlap),
        members_with_size.drop("users"),
    )
    for side in ("smaller", "larger"):
        place_details = audiences.select(
            F.col("place").alias(side),
            F.struct("folded_place", "users").alias(f"{side}_one"),
        )
        pairs = Lookup(place_details, [side]).attach(pairs)
    place_a = F.least("smaller_one", "larger_one")
    place_b = F.greatest("smaller_one", "larger_one")
    return pairs.select(
        place_a["folded_place"].alias("place_a"),
        place_b["folded_place"].alias("place_b"),
        place_a["users"].alias("users_a"),
        place_b["users"].alias("users_b"),
        (
            F.col("shared") / (place_a["users"] + place_b["users"] - F.col("shared"))
        ).alias("overlap_estimate"),
    ).filter(F.col("overlap_estimate") >= min_overlap - _TOLERANCE)


def find_candidate_pairs(members: DataFrame, min_overlap: float) -> DataFrame:
    """Generate candidate (``smaller``, ``larger``) pairs from rows of ``place``, ``user_name`` and ``users``.

    This is a set-similarity join with positional and size filters (Xiao, Wang, Lin and Yu, 2008), with no
    false negatives. Users are ranked by their number of places, rarest first. At each rank, the number of
    users remaining in a place bounds the size of the places it needs to be compared with. A user who posts
    everywhere therefore ranks last, and only pairs places small enough for that user to make them overlap.
    A pair is kept if its matched users plus those that could still match are enough to reach ``min_overlap``.
    """
    ranked_members = materialize(
        with_group_totals(
            members, ["user_name"], _floor_log2(F.count("*")).alias("commonness")
        ).filter(F.col("commonness") > 0)
    )
    # Each place's window partition has only one row per log2 frequency bucket.
    suffix_window = Window.partitionBy("place").orderBy(F.desc("commonness"))
    suffix_counts = (
        ranked_members.groupBy("place", "commonness")
        .count()
        .withColumn("remaining", F.sum("count").over(suffix_window))
    )

    user_count = F.col("users")
    min_partner_size = F.ceil(user_count * min_overlap - _TOLERANCE)
    # A pair reaches min_overlap if its intersection is at least this fraction of the sum of both set sizes.
    min_shared_fraction = min_overlap / (1 + min_overlap)
    max_partner_size = F.floor(
        F.col("remaining") / min_shared_fraction - user_count + _TOLERANCE
    )
    members_with_bounds = join_lookup(
        ranked_members, suffix_counts, ["place", "commonness"]
    ).withColumn("largest_partner", max_partner_size)

    place_stats = F.struct(
        user_count,
        "place",
        "largest_partner",
        (F.col("remaining") - F.col("count")).alias("later"),
    )
    smaller_side = members_with_bounds.filter(
        F.col("largest_partner") >= user_count
    ).select(
        "user_name",
        _floor_log2(user_count).alias("size_class"),
        place_stats.alias("smaller"),
    )
    partner_size_classes = F.sequence(
        _floor_log2(min_partner_size),
        _floor_log2(F.least(user_count, "largest_partner")),
    )
    larger_side = members_with_bounds.filter(
        F.col("largest_partner") >= min_partner_size
    ).select(
        "user_name",
        F.explode(partner_size_classes).alias("size_class"),
        place_stats.alias("larger"),
    )
    max_shared_users = F.count("*") + F.min(F.least("smaller.later", "larger.later"))
    required_shared_users = min_shared_fraction * (
        F.col("smaller.users") + F.col("larger.users")
    )
    return materialize(
        join_salted(
            larger_side,
            smaller_side,
            ["user_name", "size_class"],
            rows_per_shard=_PROBES_PER_SHARD,
        )
        .filter(F.col("smaller") < F.col("larger"))
        .filter(F.col("smaller.users") <= F.col("larger.largest_partner"))
        .filter(F.col("larger.users") <= F.col("smaller.largest_partner"))
        .groupBy(
            F.col("smaller.place").alias("smaller_place"),
            F.col("larger.place").alias("larger_place"),
        )
        .agg(
            (max_shared_users >= F.max(required_shared_users) - _TOLERANCE).alias(
                "shares_enough"
            )
        )
        .filter("shares_enough")
        .drop("shares_enough")
        .toDF("smaller", "larger")
    )


def _with_shared_users(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` users by semi-joining the smaller place's users to the larger place's."""
    smaller_members, larger_members = (
        members.withColumnRenamed("place", side) for side in ("smaller", "larger")
    )
    probes = Lookup(pairs, ["smaller"]).attach(smaller_members)
    shared_users = probes.join(larger_members, ["larger", "user_name"], "semi")
    return shared_users.groupBy("smaller", "larger").agg(F.count("*").alias("shared"))


def _floor_log2(value: Column) -> Column:
    return F.floor(F.log2(value))
