"""Naive Bayes classifier that predicts a post's country from its message, using the full training vocabulary.

The model is a table of weights by term and country that is applied with a join, so vocabulary size is unbounded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.text import distinct_words, is_non_empty, mentions
from placetally.functions.times import start_of_day
from placetally.operators.directory import with_directory_entry
from placetally.plans.joins import (
    Lookup,
    broadcast_bytes,
    join_lookup,
    with_group_totals,
)
from placetally.plans.lineage import (
    materialize,
    materialize_as_parquet,
    with_computed_once,
)
from placetally.sources.topics import POSITION

# Interpolation ratio of per-country to global term frequency (Jelinek-Mercer smoothing).
_OWN_TO_GENERAL = 0.25
# Sentinel term added to every message. Its weight is the country's log prior.
_PRIOR_TERM = ""
# Weights are stored as fixed-point integers so that scores don't depend on summation order.
_WEIGHT_SCALE = 1_000_000

# Longer terms are joined as rare terms, which bounds the size of a broadcast row.
_COMMON_TERM_BYTES = 64
_ROW_OVERHEAD_BYTES = 64
_WEIGHT_BYTES = 8


class CountryModel:
    """Weights by ``term`` and ``country``, organized for efficient scoring.

    Common terms occur in many posts and have weights for most countries, so a shuffle join would fan out heavily.
    As many as fit the broadcast limit are broadcast with one weight vector per term. The rest are joined by term.
    """

    def __init__(self, weights: DataFrame):
        priors = weights.filter(F.col("term") == _PRIOR_TERM).select("country")
        self._countries = sorted(row.country for row in priors.collect())
        row_bytes = (
            _COMMON_TERM_BYTES
            + _ROW_OVERHEAD_BYTES
            + _WEIGHT_BYTES * len(self._countries)
        )
        common_terms = materialize(
            weights.filter(F.octet_length("term") <= _COMMON_TERM_BYTES)
            .groupBy("term")
            .agg((F.count("*") * F.sum("uses")).alias("joined_rows"))
            .orderBy(F.desc("joined_rows"), "term")
            .limit(broadcast_bytes(weights.sparkSession) // row_bytes)
            .select("term")
        )
        self._common_terms = F.broadcast(common_terms)
        weights_by_country = F.map_from_entries(
            F.collect_list(F.struct("country", "weight"))
        ).alias("by_country")
        vector = F.transform(
            self._names(), lambda country: F.zeroifnull(F.col("by_country")[country])
        ).alias("vector")
        common_weights = (
            weights.join(self._common_terms, "term", "semi")
            .groupBy("term")
            .agg(weights_by_country)
        )
        self._common = F.broadcast(materialize(common_weights.select("term", vector)))
        rare_weights = weights.join(self._common_terms, "term", "anti").select(
            "term", "country", "weight"
        )
        self._rare = (
            None
            if rare_weights.isEmpty()
            else Lookup(materialize_as_parquet(rare_weights), ["term"])
        )

    def predict(self, examples: DataFrame, keys: list[str]) -> DataFrame:
        """Return each example's ``keys`` and highest-scoring country, which is null if the model is empty.

        Ties are broken by country name in ascending order.
        """
        if not self._countries:
            return examples.select(
                *keys, F.lit(None).cast("string").alias("predicted_country")
            ).distinct()
        features = examples.select(*keys, "terms")
        weights = [F.col("vector")[index] for index in range(len(self._countries))]
        if self._rare is not None:
            all_terms = examples.select(*keys, F.explode("terms").alias("term"))
            rare_weights = self._rare.attach(
                all_terms.join(self._common_terms, "term", "anti")
            )
            features = features.unionByName(
                rare_weights.drop("term"), allowMissingColumns=True
            )
            weights = [
                F.when(F.col("country") == country, F.col("weight")).otherwise(
                    common_weight
                )
                for country, common_weight in zip(self._countries, weights)
            ]
        # Join the weight vectors after the last shuffle to avoid shuffling vectors or scores.
        terms = features.repartition(*keys).withColumn("term", F.explode_outer("terms"))
        scores = F.array(*[F.zeroifnull(F.sum(weight)) for weight in weights]).alias(
            "scores"
        )
        scored = terms.join(self._common, "term", "left").groupBy(*keys).agg(scores)
        best_position = F.array_position("scores", F.array_max("scores")).cast("int")
        return scored.select(
            *keys, F.element_at(self._names(), best_position).alias("predicted_country")
        )

    def _names(self) -> Column:
        return F.lit(self._countries).cast("array<string>")


def predict_countries(
    posts: DataFrame,
    directory: DataFrame,
    first_test_day: date,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the country of posts without a place, and of held-out posts whose ``true_country`` is known.

    The model is trained on posts before ``first_test_day`` whose place has a country in the directory.
    If ``model_dir`` is given, the model is saved there. The path must not already exist.
    """
    timestamped_posts = posts.filter(F.col("event_time").isNotNull()).select(
        *POSITION, "place", "event_time", "msg"
    )
    is_labelled = F.col("true_country").isNotNull()
    eligible_posts = (
        with_directory_entry(timestamped_posts, directory, ["country_name"], "left")
        .withColumn(
            "true_country", F.when(is_non_empty("place"), F.col("country_name"))
        )
        .filter(is_labelled | ~is_non_empty("place"))
        .withColumn(
            "trains", is_labelled & (F.col("event_time") < start_of_day(first_test_day))
        )
    )
    # Materialize as Parquet because, unlike a checkpoint, it is compressed.
    examples = materialize_as_parquet(
        _with_terms(eligible_posts).select(*POSITION, "true_country", "terms", "trains")
    )
    weights = materialize_as_parquet(_fit(examples.filter("trains")))
    if model_dir is not None:
        weights.write.parquet(model_dir)
    return CountryModel(weights).predict(
        examples.filter("NOT trains"), [*POSITION, "true_country"]
    )


def load_model(spark: SparkSession, model_dir: str) -> CountryModel:
    """Load a model saved by ``predict_countries``. The ``uses`` column is optional and doesn't affect predictions."""
    weights = spark.read.parquet(model_dir)
    return CountryModel(
        weights if "uses" in weights.columns else weights.withColumn("uses", F.lit(1))
    )


def filter_posts_without_place(posts: DataFrame) -> DataFrame:
    """Return posts that have an event time but no place. Supports batch and streaming input."""
    posts_without_place = posts.filter(
        F.col("event_time").isNotNull() & ~is_non_empty("place")
    )
    return posts_without_place.select(*POSITION, "user_name", "msg", "event_time")


def with_predicted_country(posts: DataFrame, model: CountryModel) -> DataFrame:
    """Add ``predicted_country`` based on each post's ``msg``. The input is scanned more than once."""
    return posts.join(model.predict(_with_terms(posts), POSITION), POSITION)


def _with_terms(posts: DataFrame) -> DataFrame:
    message = F.coalesce("msg", F.lit(""))
    mention_terms = F.transform(
        mentions(message), lambda name: F.concat(F.lit("@"), name)
    )
    return with_computed_once(
        posts,
        terms=F.concat(F.lit([_PRIOR_TERM]), distinct_words(message), mention_terms),
    )


def _fit(training: DataFrame) -> DataFrame:
    """Compute the log-odds ``weight`` and count (``uses``) of each observed ``term`` and ``country`` pair."""
    terms = training.select(
        F.explode("terms").alias("term"), F.col("true_country").alias("country")
    )
    terms = terms.groupBy("term", "country").agg(F.count("*").alias("uses"))
    terms = with_group_totals(terms, ["country"], F.sum("uses").alias("country_uses"))
    total_count = terms.agg(F.sum("uses")).first()[0] or 1
    terms = join_lookup(
        terms,
        terms.groupBy("term").agg(F.sum("uses").alias("term_uses")),
        ["term"],
        skewed=False,
    )

    country_share = F.col("uses") / F.col("term_uses")
    lift = country_share * total_count / F.col("country_uses")
    weight = F.when(F.col("term") == _PRIOR_TERM, F.log(country_share)).otherwise(
        F.log1p(_OWN_TO_GENERAL * lift)
    )
    return terms.select(
        "term",
        "country",
        F.round(weight * _WEIGHT_SCALE).cast("bigint").alias("weight"),
        "uses",
    )
