import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows_equal, settings
from touchcredit.llm import calibration, queries, toxicity
from touchcredit.llm.boosting import BoostedTrees
from touchcredit.llm.examples import sample_labelled_documents
from touchcredit.llm.network import MultilayerPerceptron
from touchcredit.llm.quality import fit_quality_model
from touchcredit.llm.random_indexing import WordVectors
from touchcredit.llm.tables import read_documents, read_labels
from touchcredit.sources.workspace import create_small_dataframe

SCORING_QUERIES = [
    (queries.toxicity_scores, "toxic"),
    (queries.quality_scores, "quality"),
]


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, mark int")


def insulting(n):
    """Generate text containing synthetic insults."""
    words = [
        stem + suffix for stem in ("grubnax", "zorlix") for suffix in ("", "er", "ish")
    ]
    insults = random.Random(n).choices(words, k=2)
    return (
        f"{generate_text(n, 30)} you {insults[0]} {generate_text(-n, 30)} {insults[1]}"
    )


def junk(n):
    """Generate deliberately low-quality text: a navigation menu or repeated words."""
    words = generate_text(n, 60).split()
    return (
        " | ".join(words)
        if n % 2
        else " ".join(word for word in words[:6] for _ in range(10))
    )


@pytest.mark.parametrize("model", [BoostedTrees, MultilayerPerceptron])
def test_models_learn_nonlinear_decision_boundary(model):
    features = np.random.default_rng(0).normal(size=(4000, 6))
    labels = (np.hypot(features[:, 0], features[:, 1]) < 1.1).astype(float)
    margins = model.fit(features[:3000], labels[:3000]).margins(features[3000:])
    assert np.mean((margins > 0) == labels[3000:]) > 0.95


def test_isotonic_calibration_pools_violators():
    calibrator = calibration.IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 3, 4]), np.array([0.0, 1, 0, 0, 1])
    )
    assert calibrator(np.array([0, 2, 3, 3.5, 9])) == pytest.approx(
        [0, 1 / 3, 1 / 3, 2 / 3, 1]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < calibration.sigmoid(margins)).astype(float)
    assert calibration.fit_temperature(3 * margins, labels) == pytest.approx(
        3, rel=0.05
    )


def test_toxicity_features_match_known_values():
    texts = pa.array(["YOU are a “z0rl1x”!!", "zorlings, sooo far", "you", ""])
    features = toxicity.compute_named_features({"zorlix": 2.0, "zorl*": 1.0}, texts)
    assert features["word_density"] == pytest.approx([1 / 4, 0, 0, 0])
    assert features["weighted_density"] == pytest.approx([2 / 4, 1 / 3, 0, 0])
    assert features["second_person_proximity"] == pytest.approx([1 / 4, 0, 0, 0])
    assert features["disguised_rate"] == pytest.approx([1 / 4, 0, 0, 0])
    assert features["capital_rate"] == pytest.approx([3 / 24, 0, 0, 0])
    assert features["exclamation_rate"] == pytest.approx([2 / 24, 0, 0, 0])
    assert features["stretched_rate"] == pytest.approx([0, 1 / 18, 0, 0])


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we paid dearly"] * 20 + [
        generate_text(0, 3000)
    ]
    vectors = WordVectors.learn(create_documents_df(spark, list(enumerate(texts))))
    cat, dog, paid = vectors.pooled(pa.array(["cat", "dog", "paid"]))[:, :64]
    assert cat @ dog > cat @ paid + 0.3
    pooled = vectors.pooled(pa.array(["cat " * 40_000]))[0]
    assert pooled[:64] == pytest.approx(cat, abs=1e-3) and pooled[
        64:67
    ] == pytest.approx(1, abs=1e-2)


def test_word_vectors_are_independent_of_partitioning(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, 50)) for n in range(20)])
    with settings(spark, {"spark.sql.shuffle.partitions": "512"}):
        partitioned_vectors = WordVectors.learn(docs)
    assert (
        partitioned_vectors.table == WordVectors.learn(docs.coalesce(1)).table
    ).all()


@pytest.mark.parametrize(
    "fit, marked, mark",
    [(toxicity.fit_toxicity_model, insulting, 1), (fit_quality_model, junk, 0)],
)
def test_scores_unseen_and_edge_case_rows(spark, fit, marked, mark):
    labels = [mark if n % 5 == 0 else 1 - mark for n in range(800)]
    rows = [
        (n, marked(n) if labels[n] == mark else generate_text(n, 62))
        for n in range(800)
    ]
    rows += [
        (800, None),
        (801, ""),
        (None, rows[0][1]),
        rows[0],
        (802, generate_text(1, 200_000)),
    ]
    edge_case_labels = [(None, 1), (500, None), (900, 1), (0, mark)]
    labels_df = create_labels_df(spark, [*enumerate(labels[:500]), *edge_case_labels])
    docs = create_documents_df(spark, rows)
    scored_rows = docs.select("doc_id", fit(docs, labels_df, "mark").score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[800] == scores[801] and scores[None] == scores[0]
    assert np.mean([(scores[n] >= 0.7) == labels[n] for n in range(500, 800)]) > 0.97


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity_model, fit_quality_model])
def test_handles_empty_and_tiny_training_sets(spark, fit):
    docs = create_documents_df(spark, [(1, "ba"), (2, None)])
    for label_rows, expected in [([], 0.5), ([(1, 1), (2, 1)], 0.75)]:
        model = fit(docs, create_labels_df(spark, label_rows), "mark")
        assert_rows_equal(docs.select(model.score()), [(expected,)] * 2)
    both_classes_df = create_labels_df(spark, [(1, 1), (2, 0)])
    scored_rows = docs.select(fit(docs, both_classes_df, "mark").score()).collect()
    assert all(0 <= score <= 1 for (score,) in scored_rows)
    assert (
        docs.limit(0)
        .select(fit(docs.limit(0), both_classes_df, "mark").score())
        .isEmpty()
    )


def test_sample_is_bounded_and_skips_conflicting_labels(spark):
    docs = create_documents_df(spark, [(n, "ba") for n in range(20)])
    labels_df = create_labels_df(spark, [*((n, 1) for n in range(100)), (0, 0), (1, 7)])
    assert sample_labelled_documents(docs, labels_df, "mark", 5).count() == 5
    assert_rows_equal(
        sample_labelled_documents(docs, labels_df, "mark", 50).select("doc_id"),
        zip(range(1, 20)),
    )


@pytest.mark.parametrize("query, label", SCORING_QUERIES)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, label
):
    scores_df = query(spark, data_dir)
    labels_df = read_labels(spark, data_dir)
    joined_df = scores_df.join(labels_df, "doc_id")
    is_correct = (col("predicted") == col(label)).cast("int")
    assert joined_df.filter("held_out").agg(avg(is_correct)).first()[0] >= 0.94

    flipped_label = when(col("held_out"), 1 - col(label)).otherwise(col(label))
    joined_df.select("doc_id", flipped_label.alias(label)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), scores_df)
