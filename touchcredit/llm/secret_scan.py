"""Detect credentials, and distinguish leaks from examples by how widely they occur.

An example key from documentation appears in repositories of many unrelated owners, while a leaked
key is confined to its owner. Regexes therefore only generate candidates, and the distinct
repositories and owners are then counted per candidate hash. Raw values never leave their task.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, replace, when, xxhash64

from touchcredit.llm import spans
from touchcredit.llm.texts import split_batches, map_texts, text_hash, to_valid_utf8
from touchcredit.operators.skew import lookup
from touchcredit.sources.workspace import materialize


class SecretRule(NamedTuple):
    """A regex whose only capture group is the credential, and that group's minimum length."""

    pattern: str
    min_length: int = 0


# Rules whose matches are always reported.
BASE_RULES = {
    "assign": SecretRule(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": SecretRule(r"(AKIA[A-Z0-9]{14,})"),
    "hex": SecretRule(r"([0-9a-f]{16,})"),
}
# Rules whose matches are reported only if they look like real secrets and are not widely shared:
# well-known token prefixes, JSON web tokens, passwords in URLs, and any long random string.
EXTRA_RULES = {
    "vendor": SecretRule(
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,})"
    ),
    "jwt": SecretRule(
        r"\b(eyJ[A-Za-z0-9_-]{8,1000}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,})"
    ),
    "login": SecretRule(r"://[^\s/:@]+:([^\s/:@]{8,})@"),
    "random": SecretRule(r"([A-Za-z0-9+/_-]{24,}={0,2})"),
}

_RULES = BASE_RULES | EXTRA_RULES
_PATTERNS = {kind: re.compile(rule.pattern, re.ASCII) for kind, rule in _RULES.items()}
_COMBINED_PATTERN = "|".join(rule.pattern for rule in _RULES.values())
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|(.)\1{7}"
)
_LETTER_AND_DIGIT = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")
_MIN_BITS_PER_CHARACTER = 2.75

_CANDIDATE_SCHEMA = "kind string, start int, end int, replacement string, secret_hash string, looks_live boolean"
_CANDIDATE_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.bool_(),
)


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one finding per secret (see ``spans``) with ownership counts and a ``verdict``.

    The verdict is ``example`` if the value occurs across at least ``example_owners`` owners and
    ``example_repositories`` repositories. Otherwise it is ``live`` if the value looks random and
    ``placeholder`` if not. ``BASE_RULES`` matches are always reported. ``EXTRA_RULES`` matches are
    reported only if they are live and not fully covered by matches of earlier rules.

    Null and empty texts have no findings, and texts are scanned in full regardless of length. A null
    owner or repository counts as one distinct value. Rows with the same id and text share their
    findings. Extra columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        text_hash(),
        xxhash64(owner).alias("owner"),
        xxhash64(repository).alias("repository"),
        to_valid_utf8().alias("text"),
    )
    schema = (
        f"doc_id long, text_hash long, owner long, repository long, {_CANDIDATE_SCHEMA}"
    )
    candidates = materialize(map_texts(texts, _scan, schema))
    # Each step uses map-side partial aggregation, so a very common value does not cause skew.
    ownership = materialize(
        candidates.groupBy("secret_hash", "owner")
        .agg(count_distinct("repository").alias("repositories"))
        .groupBy("secret_hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    is_example = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    verdict = when(is_example, "example").when(col("looks_live"), "live")
    distinct_candidates = materialize(candidates.drop("owner", "repository").distinct())
    return (
        lookup(distinct_candidates, ownership, "secret_hash", "inner")
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .filter(col("kind").isin(*BASE_RULES) | (col("verdict") == "live"))
        .drop("looks_live")
    )


def redact_secrets(
    docs: DataFrame, keep_examples: bool = False, **ownership
) -> DataFrame:
    """Replace the credentials reported by ``find_secrets`` with ``<SECRET>``.

    Widely copied examples become ``<EXAMPLE_KEY>``, or are left as is if ``keep_examples`` is set.
    """
    is_example = col("verdict") == "example"
    example_replacement = replace("replacement", lit("<SECRET>"), lit("<EXAMPLE_KEY>"))
    findings = find_secrets(docs, **ownership).withColumn(
        "replacement",
        when(is_example, example_replacement).otherwise(col("replacement")),
    )
    return spans.redact(
        docs, findings.filter(~is_example) if keep_examples else findings
    )


def is_likely_secret(value: str) -> bool:
    """Return whether a value has high entropy, mixes letters and digits, and is not a placeholder."""
    char_probabilities = [count / len(value) for count in Counter(value).values()]
    return (
        -sum(p * math.log2(p) for p in char_probabilities) >= _MIN_BITS_PER_CHARACTER
        and len(_LETTER_AND_DIGIT.findall(value)) >= 2
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def _find_candidates(text: str) -> Iterator[tuple]:
    covered_mask = bytearray(len(text))
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            (start, end), value = match.span(), match[1]
            if len(value) < _RULES[kind].min_length:
                continue
            if kind in BASE_RULES or 0 in covered_mask[start:end]:
                covered_mask[start:end] = b"\1" * (end - start)
                replacement = (
                    f"{text[start : match.start(1)]}<SECRET>{text[match.end(1) : end]}"
                )
                digest = hashlib.sha256(value.encode()).hexdigest()
                yield kind, start, end, replacement, digest, is_likely_secret(value)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidates with their document keys, prefiltering texts with one combined regex."""
    field_names = [field.split()[0] for field in _CANDIDATE_SCHEMA.split(",")]
    for batch in split_batches(batches):
        matching_docs = batch.filter(
            pc.match_substring_regex(batch["text"], _COMBINED_PATTERN)
        )
        texts = enumerate(matching_docs["text"].to_pylist())
        candidates = [
            (row_idx, *candidate)
            for row_idx, text in texts
            for candidate in _find_candidates(text)
        ]
        if candidates:
            row_indices, *fields = zip(*candidates)
            keys = matching_docs.drop_columns("text").take(list(row_indices))
            columns = [*keys.columns, *map(pa.array, fields, _CANDIDATE_TYPES)]
            yield pa.record_batch(columns, names=[*keys.schema.names, *field_names])
