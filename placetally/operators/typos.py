"""Find names within edit distance 1 without pairwise comparisons.

An edit inserts, deletes or substitutes one code point. Deleting each character of a name in turn gives its
deletion variants. Two names with the same variant at the same position differ by a substitution, and a
name whose variant equals another name differs from it by a deletion.

Variants are never built as strings. A fingerprint is the XOR of the hashes of all (character, position) pairs,
so every variant's fingerprint can be derived from two cumulative XORs, at a cost linear in the name's length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.text import digest
from placetally.plans.lineage import materialize

# Shorter names are often one edit apart by chance.
MIN_TYPO_LENGTH = 6

# Sentinel positions for exact matches, insertions and deletions. Substitutions use their 1-based position.
_EQUAL, _TYPED_LONGER, _TYPED_SHORTER = 0, -1, -2


def build_typo_edges(names: DataFrame) -> DataFrame:
    """Build (``node``, ``neighbour``) digest edges that connect all ``name`` values one edit apart.

    Names that differ at the same position link to a single representative rather than to each other.
    """
    fingerprints = materialize(_deletion_fingerprints(names))
    deletion_variants = fingerprints.filter(F.col("position") != _EQUAL)
    full_names = fingerprints.filter(F.col("position") == _EQUAL).select(
        "fingerprint", F.col("node").alias("neighbour")
    )
    # Names in a window partition differ in a single character, so the alphabet bounds the partition size.
    variant_window = Window.partitionBy("fingerprint", "position")
    substitution_edges = deletion_variants.select(
        "node", F.min("node").over(variant_window).alias("neighbour")
    )
    return substitution_edges.union(
        deletion_variants.join(full_names, "fingerprint").select("node", "neighbour")
    )


def match_closest_names(
    input_df: DataFrame, reference_df: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return each input ``name`` within one edit of a reference name, with ``edits`` and the matched ``choice``.

    Exact matches take priority, then the smallest ``choice``. Input names shorter than ``min_length``
    must match exactly. Both DataFrames are read more than once.
    """
    # Each name explodes to one row per character, so drop names too long to match anything on the other side.
    max_length = (
        min(
            names.agg(F.max(F.length("name"))).first()[0] or 0
            for names in (input_df, reference_df)
        )
        + 1
    )
    input_df, reference_df = (
        names.filter(F.length("name") <= max_length)
        for names in (input_df, reference_df)
    )
    join_keys = ["fingerprint", "position"]
    input_keys = materialize(
        _blocking_keys(
            input_df, shortened=_TYPED_LONGER, whole=_TYPED_SHORTER
        ).distinct()
    )
    candidates = (
        _blocking_keys(reference_df, shortened=_TYPED_SHORTER, whole=_TYPED_LONGER)
        .join(input_keys, join_keys, "semi")
        .distinct()
        .join(
            reference_df.groupBy(digest("name").alias("node")).agg(
                F.min("choice").alias("choice")
            ),
            "node",
        )
        .groupBy(join_keys)
        .agg(F.min("choice").alias("choice"))
    )
    return (
        input_keys.join(candidates, join_keys)
        .groupBy("node")
        .agg(
            F.min(
                F.struct(
                    (F.col("position") != _EQUAL).cast("int").alias("edits"), "choice"
                )
            ).alias("best")
        )
        .join(input_df.select("name", digest("name").alias("node")).distinct(), "node")
        .select("name", "best.*")
        .filter((F.col("edits") == 0) | (F.length("name") >= min_length))
    )


def _deletion_fingerprints(names: DataFrame) -> DataFrame:
    """Return a ``fingerprint`` for each distinct name and deleted ``position``, with the name's digest as ``node``.

    Position ``_EQUAL`` holds the fingerprint of the full name.
    """
    characters = F.array_append(F.array_remove(F.split("name", ""), ""), F.lit(None))
    chars_df = (
        names.select("name")
        .distinct()
        .select(digest("name").alias("node"), characters.alias("characters"))
    )
    chars_df = chars_df.select(
        "node", F.posexplode("characters").alias("index", "character")
    )
    name_window = Window.partitionBy("node").orderBy("index")
    prefix_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_variant(seed: int) -> Column:
        char_hash, shifted_hash = (
            F.when(F.col("character").isNull(), 0).otherwise(
                F.xxhash64(F.lit(seed), "character", index)
            )
            for index in (F.col("index"), F.col("index") - 1)
        )
        prefix_xor = F.bit_xor(char_hash).over(prefix_window).bitwiseXOR(char_hash)
        suffix_xor = (
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(shifted_hash).over(prefix_window))
        )
        return prefix_xor.bitwiseXOR(suffix_xor)

    position = F.when(F.col("character").isNull(), _EQUAL).otherwise(F.col("index") + 1)
    return chars_df.select(
        "node",
        position.alias("position"),
        F.struct(hash_variant(0), hash_variant(1)).alias("fingerprint"),
    )


def _blocking_keys(names: DataFrame, shortened: int, whole: int) -> DataFrame:
    """Generate the (``fingerprint``, ``position``) blocking keys that join each name to its candidate matches."""
    indel_position = F.when(F.col("position") == _EQUAL, whole).otherwise(shortened)
    return _deletion_fingerprints(names).withColumn(
        "position", F.explode(F.array("position", indel_position))
    )
