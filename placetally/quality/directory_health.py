"""Integrity checks for the place directory, with the number of posts affected by each fault."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.text import fold
from placetally.operators.counts import count_by_normalized_place
from placetally.operators.directory import get_place_ancestors
from placetally.plans.joins import join_lookup


def find_directory_faults(posts_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Return one row per directory entry and ``fault``, with the number of countable posts matching its name.

    - ``unknown_parent``: the parent is missing from the directory, so rollups stop at this entry.
    - ``in_loop``: the entry is part of a cycle in the hierarchy.
    - ``shadowed``: an entry with a lower id has the same name, so all matching posts resolve to that entry.
    - ``no_country`` and ``no_utc_offset``: its posts are excluded from reports by country or by local time.
    """
    normalized_df = directory_df.withColumn("folded_place", fold("place_name"))
    name_lookup_df = (
        normalized_df.groupBy("folded_place")
        .agg(F.min("place_id").alias("entry_id"))
        .join(count_by_normalized_place(posts_df), "folded_place", "left")
    )
    ancestors_df = get_place_ancestors(directory_df).select(
        "place_id", "enclosing_id", F.lit(True)
    )
    join_keys = ["place_id", "parent_id"]
    fault_conditions = {
        "unknown_parent": F.col("parent_id").isNotNull()
        & F.col("inside_parent").isNull(),
        "in_loop": F.col("around_parent"),
        "shadowed": F.col("place_id") != F.col("entry_id"),
        "no_country": F.col("country_name").isNull(),
        "no_utc_offset": F.col("utc_offset_minutes").isNull(),
    }
    detected_faults = F.array_compact(
        F.array(
            *[F.when(condition, fault) for fault, condition in fault_conditions.items()]
        )
    )
    return (
        join_lookup(normalized_df, name_lookup_df, ["folded_place"])
        .join(
            ancestors_df.toDF("place_id", "parent_id", "inside_parent"),
            join_keys,
            "left",
        )
        .join(
            ancestors_df.toDF("parent_id", "place_id", "around_parent"),
            join_keys,
            "left",
        )
        .select(
            "place_id",
            "place_name",
            F.explode(detected_faults).alias("fault"),
            "post_count",
        )
        .fillna(0, ["post_count"])
    )
