"""Text quality classifier: an MLP over pooled random-indexing vectors, with temperature scaling.

Word vectors are learnt unsupervised from all documents. The network is trained on a bounded sample
of labelled documents, and the temperature is calibrated on margins from a held-out fold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from touchcredit.llm import examples
from touchcredit.llm.calibration import fit_temperature, sigmoid
from touchcredit.llm.examples import predict_scores
from touchcredit.llm.network import MultilayerPerceptron
from touchcredit.llm.random_indexing import WordVectors
from touchcredit.sources.workspace import scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier, serialised to each task (8 MB of word vectors, a few thousand weights)."""

    base_rate: float
    vectors: WordVectors
    network: MultilayerPerceptron | None = None
    temperature: float = 1.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, based only on its full content.

        Null is scored as an empty string. Texts can be any length. Identical texts get identical
        scores, so duplicate rows tie.
        """
        return predict_scores(self.probabilities, text)

    def keep_good(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return rows scoring at least ``threshold``, or all rows if the model has no network."""
        return docs.filter(self.score() >= threshold) if self.network else docs

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if not self.network:
            return np.full(len(texts), self.base_rate)
        return sigmoid(
            self.network.margins(self.vectors.pooled(texts)) / self.temperature
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` labelled documents (see ``sample_labelled_documents``).

    Only the sample's pooled vectors are collected to the driver, not its texts. If either class is
    missing, the model has no network and always predicts the base rate. Extra columns are ignored.
    """
    vectors = WordVectors.learn(docs)
    with scratch_scope():
        sample = examples.sample_labelled_documents(docs, labels, label, max_examples)
        features_df = examples.extract_features(sample, vectors.pooled)
        features, targets, folds = examples.collect_examples(features_df)
    if not examples.has_both_classes(targets):
        return QualityModel(examples.base_rate(targets), vectors)

    is_train, temperature = folds != 0, 1.0
    if examples.has_both_classes(targets[is_train]) and examples.has_both_classes(
        targets[~is_train]
    ):
        calibration_network = MultilayerPerceptron.fit(
            features[is_train], targets[is_train]
        )
        temperature = fit_temperature(
            calibration_network.margins(features[~is_train]), targets[~is_train]
        )
    return QualityModel(
        examples.base_rate(targets),
        vectors,
        MultilayerPerceptron.fit(features, targets),
        temperature,
    )
