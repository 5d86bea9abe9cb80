"""Removing personal data, and the words that would give it away. Built-in functions only.

Patterns find the protected entities: addresses, card and phone numbers. Blanking them is not enough
if a nickname or a street stands beside one wherever it occurs. After Sánchez and Batet
("C-sanitized: a privacy model for document redaction and sanitization", 2016), an entity ``c``
carries the information ``IC(c) = -log p(c)``, of which a term ``t`` discloses
``PMI(c; t) = log p(c, t) / (p(c) p(t))``. The probabilities are shares of all documents.

A term co-occurs with an entity if one document holds both, however far apart. An entity is paired
with all terms of its documents but those whose frequency alone proves that they cannot reveal it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    first,
    flatten,
    forall,
    isnotnull,
    left,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from touchcredit.llm import spans
from touchcredit.llm.spans import DOCUMENT_KEY_COLUMNS
from touchcredit.llm.texts import text_hash, to_valid_utf8
from touchcredit.operators.skew import lookup, semi_join
from touchcredit.sources.workspace import materialize, materialize_steps

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""
    pairs = lpad(_extract_digits(value), 20, "0")
    doubled = translate(regexp_replace(pairs, "(.).", "$1"), "0123456789", "0246813579")
    addends = split(concat(doubled, regexp_replace(pairs, ".(.)", "$1")), "")
    total = aggregate(addends, lit(0), lambda so_far, digit: so_far + digit.cast("int"))
    return length(_extract_digits(value)).between(14, 19) & (total % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class EntityKind:
    """A pattern, a text that all its matches contain, their check, and their canonical form."""

    pattern: str
    marker: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# Lookbehinds and possessive repeats do not change the matches. They keep the search linear, and off
# the stack, on runs of any length.
ENTITY_KINDS = {
    "email": EntityKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
        lower,
    ),
    "ip": EntityKind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip_address, lower
    ),
    "card": EntityKind(
        r"[0-9](?:[ -]?[0-9]){13,}+", "", _is_card_number, _extract_digits
    ),
    "phone": EntityKind(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
}


def initials(term: Column) -> Column:
    """Generalise a term to all that begin with the same two characters."""
    return concat(left(term, lit(2)), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term gives an entity away, and what stands in for it.

    It must disclose ``threshold`` of the entity's information, and occur with it in ``min_texts``
    different texts; copies of one text are no evidence. ``generalise`` maps a lower-case term to a
    broader one, which must not itself look like a term.
    """

    threshold: float = 0.9
    min_texts: int = 3
    generalise: Callable[[Column], Column] = initials

    def forms(self, terms: Column) -> Column:
        """The distinct terms of an array and their generalisations."""
        both = transform(
            array_distinct(terms),
            lambda term: array(lower(term), self.generalise(lower(term))),
        )
        return array_distinct(flatten(both))


def find_personal_data(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Findings (see ``spans``) of the ``KINDS`` of entities, and of kind ``term``.

    A revealing term is reported wherever it stands, in every document that holds its entity. Its
    replacement is its generalisation, or nothing if that is revealing too. Documents without
    entities are left alone, and an entity that is in every document has nothing to disclose.

    Null and empty texts hold nothing, and texts of any length are searched whole. Rows equal in id
    and text share their findings, and ids may be null. Other columns are ignored, and an empty
    table gives no rows.
    """
    texts = docs.select("doc_id", text_hash(), to_valid_utf8().alias("text"))

    def steps() -> DataFrame:
        suspects = materialize(
            texts.filter(reduce(or_, map(_has_pattern_match, ENTITY_KINDS.values())))
            .groupBy(DOCUMENT_KEY_COLUMNS)
            .agg(first("text").alias("text"), count("*").alias("copies"))
        )
        mentions = materialize(_find_mentions(suspects))
        revealing = materialize(
            _find_revealing_terms(texts, suspects, mentions, disclosure)
        )
        terms = _find_term_spans(suspects, revealing, disclosure)
        findings = spans.with_covered_offset(
            terms.unionByName(mentions.select(terms.columns))
        )
        return findings.filter("kind != 'term' OR end > covered").drop("covered")

    return materialize_steps(docs.sparkSession, steps)


def sanitise(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """The documents with markers such as ``<EMAIL>`` for entities, and no revealing terms."""
    return spans.redact(docs, find_personal_data(docs, disclosure))


def _has_pattern_match(kind: EntityKind) -> Column:
    return col("text").contains(kind.marker) & col("text").rlike(kind.pattern)


def _extract_all(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _explode_matches(texts: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Each match as ``value``, with its ``place`` and the gap ``before`` it."""
    around = arrays_zip(
        _extract_all("text", pattern).alias("value"),
        split("text", pattern).alias("before"),
    )
    return (
        texts.select(
            *DOCUMENT_KEY_COLUMNS, "copies", posexplode(around).alias("place", "match")
        )
        .select(
            *DOCUMENT_KEY_COLUMNS, "copies", "place", "match.*", lit(kind).alias("kind")
        )
        .withColumn("length", length("value"))
        .withColumn("advance", length("before") + col("length"))
        .filter("value IS NOT NULL")
    )


def _with_offsets(matches: DataFrame) -> DataFrame:
    """Add ``start`` and ``end``: a match ends where the gaps and matches up to it add up to."""
    so_far = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "kind").orderBy("place")
    ended = matches.withColumn("end", F.sum("advance").over(so_far).cast("int"))
    return ended.withColumn("start", col("end") - col("length"))


def _find_mentions(suspects: DataFrame) -> DataFrame:
    """The valid matches, each with its ``entity``."""

    def of_kind(name: str, kind: EntityKind) -> DataFrame:
        value = col("value")
        entity = when(kind.is_valid(value), xxhash64("kind", kind.canonical(value)))
        found = _explode_matches(
            suspects.filter(_has_pattern_match(kind)), name, kind.pattern
        )
        described = {"entity": entity, "replacement": lit(f"<{name.upper()}>")}
        return found.withColumns(described).drop("value", "before")

    matches = reduce(
        DataFrame.unionByName, (of_kind(*entry) for entry in ENTITY_KINDS.items())
    )
    return _with_offsets(matches).filter("entity IS NOT NULL")


def _find_candidate_entities(
    mentions: DataFrame, total: int, disclosure: DisclosurePolicy
) -> DataFrame:
    """For each distinct text, its ``copies`` and each ``entity`` that a term could reveal.

    A term shares at most ``entity_docs`` documents with an entity, so it misses the threshold if it
    is in more than ``max_form_docs``. Entities of the very same texts are revealed by the same
    terms, and one stands for them all: a list of addresses is not paired with itself.
    """
    held = materialize(
        mentions.select(*DOCUMENT_KEY_COLUMNS, "copies", "entity")
        .distinct()
        .groupBy("text_hash", "entity")
        .agg(F.sum("copies").alias("copies"))
    )
    entity_docs = col("entity_docs")
    # Rounded up, so that no rounding error costs a term that just meets the threshold.
    max_form_docs = ceil(
        entity_docs * F.pow(total / entity_docs, 1 - disclosure.threshold)
    )
    entities = materialize(
        held.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_docs"),
            count("*").alias("texts"),
            bit_xor("text_hash").alias("texts_hash"),
        )
        .filter((col("texts") >= disclosure.min_texts) & (entity_docs < total))
        .groupBy("entity_docs", "texts", "texts_hash")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "entity_docs", max_form_docs.alias("max_form_docs"))
    )
    return lookup(held, entities, "entity", "inner")


def _find_revealing_terms(
    texts: DataFrame,
    suspects: DataFrame,
    mentions: DataFrame,
    disclosure: DisclosurePolicy,
) -> DataFrame:
    """For each distinct text, the ``form`` of each term that reveals one of its entities."""
    total = texts.count()
    held = materialize(_find_candidate_entities(mentions, total, disclosure))

    all_forms = explode_outer(
        disclosure.forms(_extract_all("text", _TERM_PATTERN))
    ).alias("form")
    frequencies = (
        texts.select(all_forms).groupBy("form").agg(count("*").alias("form_docs"))
    )
    frequencies = materialize(
        frequencies.filter(col("form_docs") >= disclosure.min_texts)
    )

    # The forms too common for every entity of their text go before any pair is made.
    is_rare_enough = col("form_docs") <= col("max_form_docs")
    loosest = held.groupBy("text_hash").agg(
        F.max("max_form_docs").alias("max_form_docs")
    )
    holders = suspects.dropDuplicates(["text_hash"]).join(loosest, "text_hash")
    forms = materialize(holders.select("text_hash", "max_form_docs", all_forms))
    candidates = lookup(forms, frequencies, "form", "inner").filter(is_rare_enough)
    candidates = materialize(candidates.drop("max_form_docs"))
    pairs = candidates.join(held, "text_hash").filter(is_rare_enough)

    information = log(total / col("entity_docs"))
    disclosed = information + log(col("joint_docs") / col("form_docs"))
    revealing = materialize(
        pairs.groupBy("entity", "entity_docs", "form", "form_docs")
        .agg(F.sum("copies").alias("joint_docs"), count("*").alias("texts"))
        .filter(col("texts") >= disclosure.min_texts)
        .filter(disclosed >= disclosure.threshold * information)
        .select("entity", "form")
    )
    exposed = pairs.join(revealing, ["entity", "form"], "left_semi")
    return exposed.select("text_hash", "form").distinct()


def _find_term_spans(
    suspects: DataFrame, revealing: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Every occurrence of a document's revealing terms, with what may stand in for it."""
    too_close = revealing.withColumnRenamed("form", "broader").withColumn(
        "none", lit("")
    )
    replacements = (
        revealing.withColumn("broader", disclosure.generalise(col("form")))
        .join(too_close, ["text_hash", "broader"], "left")
        .select(
            "text_hash",
            "form",
            coalesce("none", "broader", lit("")).alias("replacement"),
        )
    )
    terms = _explode_matches(
        semi_join(suspects, revealing, "text_hash"), "term", _TERM_PATTERN
    )
    return (
        _with_offsets(terms.withColumn("form", lower("value")))
        .join(replacements, ["text_hash", "form"])
        .select(*DOCUMENT_KEY_COLUMNS, "kind", "start", "end", "replacement")
    )
