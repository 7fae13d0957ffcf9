"""Latent Dirichlet allocation (LDA) for large sets of short messages, using online variational Bayes.

Given the same seed and partitioning, topics and weights match MLlib's ``LDA`` up to rounding error. MLlib runs
inference one message at a time, so overhead dominates for short messages. Here each task vectorizes it over a batch.

Each message is a row whose ``hashed`` column holds the distinct feature IDs of its words.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The learning rate for update n is (n + offset) ** -decay.
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# A message has converged once the mean absolute change in its topic mixture is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3
# Topics and mixtures are initialized from a gamma distribution with this shape and a mean of 1.
_GAMMA_SHAPE = 100.0
# The seed MLlib uses to initialize every message when running inference with a fitted model.
_INFERENCE_SEED = 1_421_925_485
# Approximate number of words per inference block, sized to fit in the CPU cache.
_BLOCK_WORDS = 8192
_EPSILON = 1e-100
# Asymptotic series coefficients, from 1/x**16 down to 1/x**2.
_DIGAMMA_COEFFICIENTS = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


class LdaModel(NamedTuple):
    """Feature IDs and their topic-word weights (``strengths``, one row per topic). Unknown features are ignored."""

    features: np.ndarray
    strengths: np.ndarray
    message_prior: float


def fit(
    messages_df: DataFrame,
    features: np.ndarray,
    num_topics: int,
    message_prior: float,
    num_iterations: int,
    seed: int,
) -> LdaModel:
    """Fit an LDA model to materialized messages. Each iteration samples them with replacement at a fraction of 1.0."""
    if num_topics < 2:
        raise ValueError(f"there must be at least two themes, not {num_topics}")
    spark = messages_df.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    topic_word_weights = _draw_initial_values(
        spark, rng.nextLong(), num_topics * len(features)
    ).reshape(num_topics, -1)
    indexed_jdf = messages_df.select(
        F.monotonically_increasing_id().alias("message_no"), "hashed"
    )._jdf
    # Sample the RDD, because ``DataFrame.sample`` would select different rows than MLlib for the same seed.
    messages_rdd = indexed_jdf.javaRDD()
    num_updates = 0
    for _ in range(num_iterations):
        sample_rdd = messages_rdd.sample(True, 1.0, rng.nextLong())
        if sample_rdd.isEmpty():
            continue
        num_updates, base_seed = num_updates + 1, rng.nextLong()
        initial_mixtures = [
            _draw_initial_values(spark, base_seed + i, num_topics)
            for i in range(sample_rdd.getNumPartitions())
        ]
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, indexed_jdf.schema()),
            spark,
        )
        expected_counts = _compute_expected_counts(
            sample_df,
            LdaModel(features, topic_word_weights, message_prior),
            initial_mixtures,
        )
        if expected_counts.any():
            learning_rate = (num_updates + _LEARNING_OFFSET) ** -_LEARNING_DECAY
            topic_word_weights = (
                1 - learning_rate
            ) * topic_word_weights + learning_rate * (expected_counts + 1 / num_topics)
    return LdaModel(features, topic_word_weights, message_prior)


def infer_topic_distributions(
    messages_df: DataFrame, model: LdaModel, columns: list[str]
) -> DataFrame:
    """Return ``columns`` and each message's topic ``weights``, which sum to 1, or to 0 if it has no known words."""
    initial_mixture = _draw_initial_values(
        messages_df.sparkSession, _INFERENCE_SEED, len(model.strengths)
    )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        affinities = _compute_topic_affinities(model)
        for batch in batches:
            lengths, feature_indices = _index_known_features(batch["hashed"], model)
            mixtures = _infer_topic_mixtures(
                lengths,
                feature_indices,
                affinities,
                model.message_prior,
                initial_mixture,
            )
            weights = mixtures / mixtures.sum(axis=0) * (lengths > 0)
            yield batch.select(columns).append_column(
                "weights", _columns_to_list_array(weights)
            )

    schema = messages_df.select(
        *columns, F.lit(None).cast("array<double>").alias("weights")
    ).schema
    return messages_df.select(*columns, "hashed").mapInArrow(infer_partition, schema)


def _draw_initial_values(spark: SparkSession, seed: int, count: int) -> np.ndarray:
    """Draw gamma-distributed values with a mean of 1, using the same random number generator as MLlib."""
    jvm = spark._jvm
    # Pass the seed as two 32-bit halves. Py4J would send a small seed as an int, producing a different sequence.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_halves[0], seed_halves[1] = (
        np.array([seed >> 32, seed & 0xFFFFFFFF]).astype(np.int32).tolist()
    )
    generator = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_halves
    )
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(generator)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, basis
    )
    return np.array(gamma.sample(count).mkString(",").split(","), np.float64)


def _compute_expected_counts(
    sample_df: DataFrame, model: LdaModel, initial_mixtures: list[np.ndarray]
) -> np.ndarray:
    """Compute expected feature counts per topic (the E-step). Messages in a partition share one initial mixture."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        affinities = _compute_topic_affinities(model)
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        totals = np.zeros_like(model.strengths)
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["message_no"].to_numpy(), return_index=True, return_counts=True
            )
            lengths, feature_indices = _index_known_features(
                batch["hashed"].take(first_indices), model
            )
            topic_weights = _exp_digamma(
                _infer_topic_mixtures(
                    lengths,
                    feature_indices,
                    affinities,
                    model.message_prior,
                    initial_mixture,
                )
            )
            likelihoods = sum(
                row[feature_indices] * weights.repeat(lengths)
                for row, weights in zip(affinities, topic_weights)
            )
            scale = sample_counts.repeat(lengths) / (likelihoods + _EPSILON)
            for total, weights in zip(totals, topic_weights):
                total += np.bincount(
                    feature_indices, weights.repeat(lengths) * scale, len(total)
                )
        nonzero_indices = totals.any(axis=0).nonzero()[0]
        yield pa.record_batch(
            {
                "word": nonzero_indices,
                "uses": _columns_to_list_array(
                    totals[:, nonzero_indices] * affinities[:, nonzero_indices]
                ),
            }
        )

    expected_counts = np.zeros_like(model.strengths)
    topic_sums = F.array(
        *[F.sum(F.col("uses")[topic]) for topic in range(len(expected_counts))]
    ).alias("uses")
    counts_table = (
        sample_df.mapInArrow(
            compute_partition_counts, "word BIGINT, uses ARRAY<DOUBLE>"
        )
        .groupBy("word")
        .agg(topic_sums)
        .toArrow()
    )
    expected_counts[:, counts_table["word"].to_numpy()] = (
        pc.list_flatten(counts_table["uses"])
        .to_numpy()
        .reshape(-1, len(expected_counts))
        .T
    )
    return expected_counts


def _index_known_features(
    feature_ids: pa.Array, model: LdaModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of known features per message and their indices in the model, flattened in message order."""
    feature_indices = pc.index_in(
        pc.list_flatten(feature_ids), pa.array(model.features, pa.int32())
    )
    message_indices = (
        pc.list_parent_indices(feature_ids)
        .filter(feature_indices.is_valid())
        .to_numpy()
    )
    return np.bincount(
        message_indices, minlength=len(feature_ids)
    ), feature_indices.drop_null().to_numpy().astype(np.intp)


def _compute_topic_affinities(model: LdaModel) -> np.ndarray:
    """Return each feature's geometric mean probability per topic, plus a trailing zero column for padding messages."""
    affinities = _exp_digamma(model.strengths) / _exp_digamma(
        model.strengths.sum(axis=1, keepdims=True)
    )
    return np.pad(affinities, [(0, 0), (0, 1)])


def _infer_topic_mixtures(
    lengths: np.ndarray,
    feature_indices: np.ndarray,
    affinities: np.ndarray,
    prior: float,
    start: np.ndarray,
) -> np.ndarray:
    """Infer topic mixtures (expected word counts per topic plus the prior), with one column per message.

    Messages of similar length are updated in blocks. Unconverged messages form new blocks until all have converged.
    """
    mixtures = np.repeat(start[:, None], len(lengths), axis=1)
    offsets = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        unconverged = []
        while len(pending):
            max_length = lengths[pending[0]]
            block, pending = np.split(pending, [max(_BLOCK_WORDS // max_length, 1)])
            positions = np.arange(max_length)[:, None]
            padded = np.where(
                positions < lengths[block],
                feature_indices.take(offsets[block] + positions, mode="clip"),
                -1,
            )
            mixtures[:, block], active_mask = _iterate_until_half_converged(
                mixtures.take(block, axis=1), affinities.take(padded, axis=1), prior
            )
            unconverged.append(block[active_mask])
        pending = np.concatenate(unconverged)
    return mixtures


def _iterate_until_half_converged(
    mixtures: np.ndarray, affinities: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Update the mixtures until at least half have converged, and return them with a mask of unconverged messages.

    ``affinities`` has shape (topics, words, messages).
    """
    active_mask = np.ones(mixtures.shape[1], bool)
    while 2 * np.count_nonzero(active_mask) > len(active_mask):
        topic_weights = _exp_digamma(mixtures)
        likelihoods = np.einsum("twm,tm->wm", affinities, topic_weights) + _EPSILON
        updated_mixtures = (
            topic_weights * np.einsum("twm,wm->tm", affinities, 1 / likelihoods) + prior
        )
        mean_change = np.abs(updated_mixtures - mixtures).sum(axis=0) / len(mixtures)
        mixtures = np.where(active_mask, updated_mixtures, mixtures)
        active_mask &= mean_change > _CONVERGENCE_TOLERANCE
    return mixtures, active_mask


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` for x > 0: shift x above 5 with the recurrence, then apply the asymptotic series."""
    shifted = x.copy()
    correction = np.zeros_like(x)
    scratch = np.empty_like(x)
    for step in range(5):
        np.less_equal(x, 5 - step, out=scratch)
        correction += scratch / shifted
        shifted += scratch
    inverse = 1 / shifted
    inverse_squared = np.square(inverse, out=scratch)
    series = _DIGAMMA_COEFFICIENTS[0] * inverse_squared
    for coefficient in _DIGAMMA_COEFFICIENTS[1:]:
        series += coefficient
        series *= inverse_squared
    series -= 0.5 * inverse
    series -= correction
    return shifted * np.exp(series, out=series)


def _columns_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), np.int32), matrix.T.ravel()
    )
