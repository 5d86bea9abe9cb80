"""Prepare labelled training data for the classifiers and apply fitted models to a column."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from touchcredit.llm import arrays
from touchcredit.llm.texts import split_batches, map_column, to_valid_utf8
from touchcredit.sources.workspace import materialize

NUM_FOLDS = 4


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``doc_id``, ``label``, ``text`` and ``fold``.

    Sampling is based on a hash of the id. Labels other than 0 and 1 are ignored, as are documents
    with conflicting labels. Duplicate ids keep the lexicographically smallest text. Rows with a
    null id are dropped, and empty inputs produce an empty sample.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return materialize(
        docs_df.select("doc_id", to_valid_utf8().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(F.hash("text"), lit(NUM_FOLDS)))
    )


def extract_features(
    sample_df: DataFrame, feature_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Replace the sample's ``text`` column with a ``features`` array."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        matrix = feature_fn(texts).astype(np.float32)
        return arrays.as_lists(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    passthrough_cols = ["doc_id", "label", "fold"]
    return map_column(
        sample_df, col("text"), extract_batch, "features array<float>", passthrough_cols
    )


def collect_examples(
    features_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect ``extract_features`` output as a feature matrix, labels and folds, sorted by id."""
    table = features_df.toArrow().sort_by("doc_id")
    values, sizes = arrays.flatten_lists(table["features"])
    matrix = values.reshape(len(table), sizes.max(initial=0))
    return matrix, table["label"].to_numpy(), table["fold"].to_numpy()


def has_both_classes(labels: np.ndarray) -> bool:
    return 0 < labels.sum() < len(labels)


def base_rate(labels: np.ndarray) -> float:
    """Return the positive class rate, Laplace-smoothed so it is defined even for empty input."""
    return float(labels.sum() + 1) / (len(labels) + 2)


def predict_scores(
    predict_proba: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Score untruncated texts with a model, in size-limited batches."""

    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        batch_scores = [predict_proba(batch["text"]) for batch in batches]
        return pa.array(np.concatenate([np.zeros(0), *batch_scores]))

    return arrow_udf(score, "double")(to_valid_utf8(text))
