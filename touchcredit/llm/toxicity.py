"""A toxicity classifier: boosted trees over a few dense features, with isotonic calibration.

The features measure lexicon term density, the proximity of those terms to second-person pronouns,
and rates of uppercase letters, punctuation and obfuscated spellings. The lexicon of whole words and
stems is learned from the labels, so it works for any language. Training features are computed out
of fold to prevent target leakage; otherwise the trees would overfit to words unique to one example.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, log, struct

from touchcredit.llm import arrays, examples
from touchcredit.llm.boosting import BoostedTrees
from touchcredit.llm.calibration import IsotonicCalibrator, smooth_labels
from touchcredit.llm.examples import NUM_FOLDS, predict_scores
from touchcredit.llm.texts import split_batches
from touchcredit.llm.vectors import top_n_per_group
from touchcredit.llm.words import ALPHANUMERIC, Words, byte_classes
from touchcredit.sources.workspace import scratch_scope

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves u ur du dich dir dein deine ihr euch "
    "tu toi ton ta tes vous votre tú ti tus usted ustedes vosotros"
).split()
# Characters commonly substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
STEM_LENGTHS = range(3, 8)

_WORD_CLASSES = byte_classes(ALPHANUMERIC + b"@$")
_LEETSPEAK_TABLE = np.frombuffer(
    bytes.maketrans(
        "".join(LEETSPEAK_MAP).encode(), "".join(LEETSPEAK_MAP.values()).encode()
    ),
    np.uint8,
)
_CHARACTER_CLASSES = byte_classes(
    string.ascii_uppercase.encode(), string.punctuation.encode(), b"!?"
)
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_OBFUSCATION_PATTERN = r"\pL[0-9@$]+\pL"
_MIN_TOXIC_TEXTS = 2
_MIN_PRECISION = 0.8


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``lexicon`` maps words and ``*``-suffixed stems to toxicity log odds."""

    base_rate: float
    lexicon: Mapping[str, float]
    trees: tuple[BoostedTrees, ...] = ()
    calibration: IsotonicCalibrator | None = None

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, based only on its full content.

        Null is scored as an empty string. Texts may have any length. Scoring is deterministic, so
        duplicate rows tie.
        """
        return predict_scores(self.probabilities, text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if not self.trees:
            return np.full(len(texts), self.base_rate)
        X = features(self.lexicon, texts)
        return self.calibration(np.mean([model.margins(X) for model in self.trees], 0))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` labelled documents (see ``sample_labelled_documents``).

    Only their features and ``max_terms`` terms per lexicon are collected to the driver. Unless both
    classes are present, the model always predicts the base rate. Extra columns are ignored.
    """
    with scratch_scope():
        sample_df = examples.sample_labelled_documents(
            docs, labels, label, max_examples
        )
        *out_of_fold_lexicons, lexicon = _learn_lexicons(sample_df, max_terms)
        fold_dfs = (
            examples.extract_features(
                sample_df.filter(col("fold") == fold), partial(features, fold_lexicon)
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        X, y, folds = examples.collect_examples(reduce(DataFrame.union, fold_dfs))
    if not examples.has_both_classes(y):
        return ToxicityModel(examples.base_rate(y), lexicon)

    trees = tuple(
        BoostedTrees.fit(X[folds != k], y[folds != k]) for k in range(NUM_FOLDS)
    )
    out_of_fold_margins = np.choose(folds, [model.margins(X) for model in trees])
    calibration = IsotonicCalibrator.fit(out_of_fold_margins, smooth_labels(y))
    return ToxicityModel(examples.base_rate(y), lexicon, trees, calibration)


def features(lexicon: Mapping[str, float], texts: pa.Array) -> np.ndarray:
    return np.column_stack(
        list(compute_named_features(lexicon, texts).values())
    ).astype(np.float32)


def compute_named_features(
    lexicon: Mapping[str, float], texts: pa.Array
) -> dict[str, np.ndarray]:
    """Return per-text feature values, keyed by feature name."""
    terms = _Terms(texts)
    text_ids = terms.text_numbers
    word_count = np.maximum(terms.counts, 1)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts))

    vocabulary = pa.array(lexicon, pa.string())
    weights = np.array([*lexicon.values(), 0], np.float32)
    form_weights = [
        weights[pc.index_in(form, vocabulary).fill_null(-1)] for form in terms.forms
    ]
    whole_word_weights = form_weights[0][terms.numbers]
    token_weights = np.max(form_weights, 0)[terms.numbers]
    hits = np.flatnonzero(token_weights)
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_ids[hits], token_weights[hits])

    is_pronoun = np.asarray(pc.is_in(terms.forms[0], pa.array(SECOND_PERSON_PRONOUNS)))[
        terms.numbers
    ]
    pronoun_positions = np.flatnonzero(is_pronoun)
    max_proximity = np.zeros(len(texts))
    for offset in (-1, 0) if len(pronoun_positions) else ():
        neighbors = pronoun_positions.take(
            pronoun_positions.searchsorted(hits) + offset, mode="clip"
        )
        proximity = (text_ids[neighbors] == text_ids[hits]) / (
            1 + np.abs(neighbors - hits)
        )
        np.maximum.at(max_proximity, text_ids[hits], proximity)

    uppercase_rate, punctuation_rate, exclamation_rate, elongation_rate = (
        _compute_character_rates(texts)
    )
    return {
        "weighted_density": sum_per_text(token_weights) / word_count,
        "word_density": sum_per_text(whole_word_weights > 0) / word_count,
        "lexicon_density": sum_per_text(token_weights > 0) / word_count,
        "lexicon_hits": sum_per_text(token_weights > 0),
        "strongest_term": max_weights,
        "second_person_density": sum_per_text(is_pronoun) / word_count,
        "second_person_proximity": max_proximity,
        "capital_rate": uppercase_rate,
        "punctuation_rate": punctuation_rate,
        "exclamation_rate": exclamation_rate,
        "stretched_rate": elongation_rate,
        "disguised_rate": sum_per_text(terms.is_disguised[terms.numbers]) / word_count,
    }


class _Terms:
    """A batch's lowercased words, dictionary-encoded: ``numbers`` indexes the distinct spellings.

    ``forms`` holds each spelling with leetspeak normalized, followed by its stems.
    """

    def __init__(self, texts: pa.Array):
        cleaned_texts = pc.replace_substring_regex(
            texts, _UNICODE_PUNCTUATION_PATTERN, " "
        )
        words = Words.of(pc.utf8_lower(cleaned_texts), _WORD_CLASSES)
        self.counts = words.counts
        self.text_numbers = words.text_numbers
        encoded = words.strings().dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        spellings = encoded.dictionary
        self.is_disguised = np.asarray(
            pc.match_substring_regex(spellings, _OBFUSCATION_PATTERN)
        )

        data, offsets = arrays.flatten_strings(pc.ascii_rtrim(spellings, "@$"))
        normalized = arrays.as_binary(_LEETSPEAK_TABLE[data], offsets).cast(pa.string())
        stems = (
            pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS
        )
        self.forms = [
            normalized,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]


def _compute_character_rates(texts: pa.Array) -> list[np.ndarray]:
    """Return per-byte rates of uppercase, punctuation except ``!?``, ``!?`` and tripled letters."""
    data, offsets = arrays.flatten_strings(texts)
    class_ids = _CHARACTER_CLASSES[data]
    tripled = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    in_same_text = offsets.searchsorted(tripled, "right") == offsets.searchsorted(
        tripled + 2, "right"
    )
    tripled = tripled[
        in_same_text & (data[tripled] >= ord("a")) & (data[tripled] <= ord("z"))
    ]
    match_positions = [
        *(np.flatnonzero(class_ids == class_id) for class_id in (1, 2, 3)),
        tripled,
    ]
    text_lengths = np.maximum(np.diff(offsets), 1)
    return [
        np.diff(positions.searchsorted(offsets)) / text_lengths
        for positions in match_positions
    ]


def _learn_lexicons(sample_df: DataFrame, max_terms: int) -> list[dict[str, float]]:
    """Learn lexicons of high-precision toxic terms: one per held-out fold, then one on all data."""
    cells = [
        f"{class_name}_{fold}"
        for class_name in ("clean", "toxic")
        for fold in range(NUM_FOLDS)
    ]
    term_counts_df = (
        sample_df.select(
            "text", (col("label") * NUM_FOLDS + col("fold")).cast("int").alias("cell")
        )
        .distinct()
        .mapInArrow(
            partial(_count_terms, cells), f"term string, {' long, '.join(cells)} long"
        )
        .groupBy("term")
        .agg(*(F.sum(cell).alias(cell) for cell in cells))
    )

    def sum_out_of_fold_counts(held_out_fold: int) -> Column:
        clean, toxic = (
            sum(
                col(f"{class_name}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            ).alias(class_name)
            for class_name in ("clean", "toxic")
        )
        return struct(lit(held_out_fold).alias("lexicon"), clean, toxic)

    toxic, clean = col("toxic"), col("clean")
    toxic_terms_df = (
        term_counts_df.select(
            "term", inline(array(*map(sum_out_of_fold_counts, range(NUM_FOLDS + 1))))
        )
        .filter(
            (toxic >= _MIN_TOXIC_TEXTS) & (toxic >= _MIN_PRECISION * (toxic + clean))
        )
        .withColumn("weight", log((toxic + 1) / (clean + 1)))
    )
    lexicons = [{} for _ in range(NUM_FOLDS + 1)]
    for row in top_n_per_group(
        toxic_terms_df, "lexicon", max_terms, desc("weight"), "term"
    ).collect():
        lexicons[row.lexicon][row.term] = row.weight
    return lexicons


def _count_terms(
    cells: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's document frequencies of words and stems per (class, fold) cell."""
    for batch in split_batches(batches):
        terms = _Terms(batch["text"])
        cell_ids = batch["cell"].to_numpy()
        forms = pa.concat_arrays(terms.forms).dictionary_encode()
        form_ids_by_spelling = forms.indices.to_numpy().reshape(len(terms.forms), -1)
        spelling_ids, text_ids = _distinct_pairs(terms.numbers, terms.text_numbers)
        form_ids, text_ids = _distinct_pairs(
            form_ids_by_spelling[:, spelling_ids], text_ids
        )
        vocab_size = len(forms.dictionary)
        counts = np.bincount(
            cell_ids[text_ids] * vocab_size + form_ids,
            minlength=len(cells) * vocab_size,
        )
        columns = [forms.dictionary, *counts.reshape(len(cells), vocab_size)]
        yield pa.record_batch(columns, names=["term", *cells])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second, None)
    pairs = pairs[arrays.run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
