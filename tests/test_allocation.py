"""Tests that batched LDA inference matches MLlib's per-message inference. All messages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorSlicer
from pyspark.sql import functions as F

from placetally.models.allocation import fit, infer_topic_distributions
from placetally.models.themes import compute_theme_distribution
from placetally.plans.lineage import materialize
from tests.building import make_post, make_posts_df, settings
from tests.comparing import collect_sorted_rows


def make_hashing_tf():
    return HashingTF(
        inputCol="words", outputCol="vector", numFeatures=2**16, binary=True
    )


def make_mllib_stages(feature_indices, num_topics, iterations, seed):
    lda = LDA(
        k=num_topics,
        seed=seed,
        maxIter=iterations,
        subsamplingRate=1.0,
        learningOffset=1.0,
    )
    lda.setParams(docConcentration=[0.05], optimizeDocConcentration=False)
    return [
        VectorSlicer(inputCol="vector", outputCol="features", indices=feature_indices),
        lda,
    ]


@pytest.mark.parametrize(
    ("lengths", "iterations", "seed"),
    [([*range(13)] * 200 + [300, 12_000], 3, 0), ([5, 0], 10, 7)],
    ids=["short, long and empty messages", "draws that hold no word"],
)
def test_topics_and_distributions_match_mllib(spark, lengths, iterations, seed):
    rng = random.Random(0)
    texts = [
        [f"w{n}" for n in rng.sample(range(max(length, 60)), length)]
        for length in lengths
    ]
    hashed_df = make_hashing_tf().transform(
        spark.createDataFrame(
            enumerate(texts), "id INT, words ARRAY<STRING>"
        ).repartition(3)
    )
    messages_df = materialize(
        hashed_df.withColumn("hashed", F.unwrap_udt("vector")["indices"])
    )
    feature_indices = sorted(
        {index for row in messages_df.collect() for index in row.hashed}
    )[2:]
    mllib_model = Pipeline(
        stages=make_mllib_stages(feature_indices, 4, iterations, seed)
    ).fit(messages_df)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        model = fit(messages_df, np.array(feature_indices), 4, 0.05, iterations, seed)
        weights = [
            row.weights
            for row in infer_topic_distributions(messages_df, model, ["id"]).collect()
        ]
    np.testing.assert_allclose(
        model.strengths.T, mllib_model.stages[-1].topicsMatrix().toArray(), rtol=1e-7
    )
    np.testing.assert_allclose(
        weights,
        [row[-1].toArray() for row in mllib_model.transform(messages_df).collect()],
        1e-7,
    )


def test_inference_uses_arrow_batches_without_rehashing_messages(spark, capsys):
    compute_theme_distribution(
        make_posts_df(
            spark, [make_post(place, "12:00", msg="rain") for place in "ABC"]
        ),
        themes=2,
    ).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "UDF" not in plan


def test_loading_saved_mllib_pipeline_preserves_topic_distributions(spark, target):
    training_df = spark.createDataFrame(
        [(["goal", "match"],), (["soup", "bread"],)] * 5, "words ARRAY<STRING>"
    )
    feature_indices = sorted(
        make_hashing_tf().indexOf(word) for word in ["goal", "match", "soup", "bread"]
    )
    label_stage = SQLTransformer(
        statement="SELECT *, array('one', 'other') AS labels FROM __THIS__"
    )
    mllib_model = Pipeline(
        stages=[
            make_hashing_tf(),
            *make_mllib_stages(feature_indices, 2, 2, 0),
            label_stage,
        ]
    ).fit(training_df)
    mllib_model.save(target)
    rows = collect_sorted_rows(
        compute_theme_distribution(
            make_posts_df(spark, [make_post("pitch", "12:00", msg="goal match")]),
            model_dir=target,
        )
    )
    assert [row[3] for row in rows] == ["one", "other"]
    assert [row[4] for row in rows] == pytest.approx(
        list(mllib_model.transform(training_df).first().topicDistribution), 1e-9
    )
