"""Topic modelling: extract recurring message themes with latent Dirichlet allocation (LDA)."""

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.text import distinct_words
from placetally.functions.times import utc_day
from placetally.models.allocation import LdaModel, fit, infer_topic_distributions
from placetally.operators.posts import filter_countable_posts
from placetally.plans.lineage import materialize
from placetally.plans.ranking import top_per_group
from placetally.sources.folders import Folder

# Number of buckets for feature hashing. The model stores one weight per theme and feature.
_NUM_FEATURES = 2**16
# Words with a very low or very high document frequency don't discriminate between themes.
_MIN_DOC_FREQUENCY = 3
_MAX_DOC_FREQUENCY_RATIO = 0.3

# Each iteration samples from the full corpus, with a sample size equal to the corpus size.
_ITERATIONS = 10
# Use a low document concentration because short messages rarely cover more than one theme.
_THEMES_PER_MESSAGE_PRIOR = 0.05
_LABEL_WORDS = 6


def compute_theme_distribution(
    posts: DataFrame, themes: int = 12, seed: int = 0, model_dir: str | None = None
) -> DataFrame:
    """Return one row per place, day and theme, with the theme's top words and its share of ``post_count``.

    Shares sum to 1 for each place and day. Posts with no informative words are assigned to a null theme.
    Duplicate messages all count towards the shares, but are deduplicated per place and day for training,
    so that a burst of identical posts doesn't form its own theme.

    The first run with a given ``model_dir`` saves the model there, and later runs load it instead of
    retraining. This keeps theme numbers and their meanings stable across runs.
    """
    spark = posts.sparkSession
    messages = materialize(_aggregate_messages(posts))
    if model_dir is not None and Folder(spark, model_dir).names():
        model, labels = _load_model(spark, model_dir)
    elif (fit_result := _fit_theme_model(messages, themes, seed)) is not None:
        model, labels = fit_result
        if model_dir is not None:
            _save_model(spark, model, labels, model_dir)
    else:
        return _aggregate_theme_shares(
            messages.withColumn("weights", F.array().cast("array<double>")), []
        )
    return _aggregate_theme_shares(
        infer_topic_distributions(messages, model, ["place", "post_day", "posts"]),
        labels,
    )


def _aggregate_messages(posts: DataFrame) -> DataFrame:
    """Count ``posts`` by place, day and ``words`` (space-separated), and add their feature indices as ``hashed``."""
    message_counts = (
        filter_countable_posts(posts)
        .groupBy(
            "place",
            utc_day("event_time").alias("post_day"),
            distinct_words("msg").alias("words"),
        )
        .agg(F.count("*").alias("posts"))
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="vector", numFeatures=_NUM_FEATURES, binary=True
    )
    compact_columns = {
        "words": F.array_join("words", " "),
        "hashed": F.unwrap_udt("vector")["indices"],
    }
    return (
        hashing_tf.transform(message_counts).withColumns(compact_columns).drop("vector")
    )


def _fit_theme_model(
    messages: DataFrame, themes: int, seed: int
) -> tuple[LdaModel, list[str]] | None:
    """Return a fitted LDA model and its theme labels, or None if no feature passes the document frequency filter."""
    max_doc_freq = max(_MAX_DOC_FREQUENCY_RATIO * messages.count(), _MIN_DOC_FREQUENCY)
    doc_freqs = (
        messages.select(F.explode("hashed").alias("feature")).groupBy("feature").count()
    )
    selected_features = (
        doc_freqs.filter(F.col("count").between(_MIN_DOC_FREQUENCY, max_doc_freq))
        .toArrow()["feature"]
        .to_numpy()
    )
    if len(selected_features) == 0:
        return None
    model = fit(
        messages,
        np.sort(selected_features),
        themes,
        _THEMES_PER_MESSAGE_PRIOR,
        _ITERATIONS,
        seed,
    )
    return model, _build_theme_labels(
        infer_topic_distributions(messages, model, ["words"]), themes, max_doc_freq
    )


def _save_model(
    spark: SparkSession, model: LdaModel, labels: list[str], model_dir: str
) -> None:
    model_data = {
        "features": [model.features],
        "strengths": [list(model.strengths)],
        "labels": [labels],
    }
    spark.createDataFrame(
        pa.table(model_data | {"message_prior": [model.message_prior]})
    ).write.parquet(model_dir)


def _load_model(spark: SparkSession, model_dir: str) -> tuple[LdaModel, list[str]]:
    """Load a saved model and its theme labels. Also supports the legacy MLlib pipeline format."""
    if Folder(spark, model_dir).holds("stages"):
        _, feature_selector, lda, label_stage = PipelineModel.load(model_dir).stages
        model = LdaModel(
            np.array(feature_selector.getIndices()),
            lda.topicsMatrix().toArray().T,
            lda.getDocConcentration()[0],
        )
        return model, label_stage.transform(spark.range(1)).first().labels
    row = spark.read.parquet(model_dir).first()
    return (
        LdaModel(np.array(row.features), np.array(row.strengths), row.message_prior),
        row.labels,
    )


def _build_theme_labels(
    messages: DataFrame, themes: int, max_doc_freq: float
) -> list[str]:
    """Build a label for each theme from its highest-weighted words."""
    total_weights = F.array(
        *[F.sum(F.col("weights")[theme]) for theme in range(themes)]
    )
    word_weights = (
        messages.filter(F.col("words") != "")
        .select(F.explode(F.split("words", " ")).alias("word"), "weights")
        .groupBy("word")
        .agg(F.count("*").alias("uses"), total_weights.alias("totals"))
        .filter(F.col("uses") <= max_doc_freq)
        .select("word", F.posexplode("totals").alias("theme_no", "weight"))
    )
    top_words = top_per_group(
        word_weights, ["theme_no"], [F.desc("weight"), "word"], _LABEL_WORDS
    ).collect()
    top_words.sort(key=lambda row: row.rank_no)
    return [
        " ".join(row.word for row in top_words if row.theme_no == theme)
        for theme in range(themes)
    ]


def _aggregate_theme_shares(messages: DataFrame, labels: list[str]) -> DataFrame:
    posts = F.col("posts")
    has_theme = F.array_max("weights") > 0
    theme_totals = [
        F.sum(F.when(has_theme, F.col("weights")[theme] * posts))
        for theme in range(len(labels))
    ]
    unassigned_total = F.sum(F.when(~has_theme.eqNullSafe(True), posts))
    return (
        messages.groupBy("place", "post_day")
        .agg(
            F.sum(posts).alias("post_count"),
            F.array(*theme_totals, unassigned_total).alias("totals"),
        )
        .select(
            "place",
            "post_day",
            "post_count",
            F.posexplode("totals").alias("number", "total"),
        )
        .filter(F.col("total").isNotNull())
        .select(
            "place",
            "post_day",
            F.nullif("number", F.lit(len(labels))).alias("theme_no"),
            F.get(F.lit(labels).cast("array<string>"), "number").alias("theme_words"),
            (F.col("total") / F.col("post_count")).alias("theme_share"),
            "post_count",
        )
    )
