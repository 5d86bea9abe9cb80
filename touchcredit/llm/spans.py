"""Findings in texts: gathering them per document, summing them up and blanking them out.

A finding is a row of ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end`` and ``replacement``.
Positions count code points from 0, and the end is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    lit,
    nullif,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from touchcredit.llm.sieve import with_sparse_findings
from touchcredit.llm.texts import unique_column_name, to_valid_utf8, with_findings
from touchcredit.sources.workspace import materialize

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]

_BLOCK_CHARACTERS = 256


def summarise_findings(
    docs: DataFrame, findings: DataFrame, base_kinds: Sequence[str]
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_<kind>``, ``base_sha256`` and ``spans``.

    ``spans`` lists all findings as ``kind:start:end``, by start and then in the order of the kinds.
    The counts and the digest of such a list cover the base kinds only.
    """
    order = nullif(array_position(lit(list(base_kinds)), col("kind")), lit(0))
    span = struct("start", coalesce(order, lit(len(base_kinds) + 1)), "kind", "end")
    gathered = findings.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(span))
    )
    found = coalesce("found", array())

    def of_kind(*kinds: str) -> Column:
        return F.filter(found, lambda one: one["kind"].isin(*kinds))

    def listed(some: Column) -> Column:
        entries = transform(
            some, lambda one: concat_ws(":", one.kind, one.start, one.end)
        )
        return array_join(entries, ",")

    return with_findings(docs.select("doc_id", "text"), gathered, "found").select(
        "doc_id",
        *(size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds),
        sha2(listed(of_kind(*base_kinds)), 256).alias("base_sha256"),
        listed(found).alias("spans"),
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents, with all their columns, and each finding in ``text`` replaced.

    Findings that overlap are replaced as one, by the replacement of the first. Texts without
    findings, null ones included, stay as they are. The time is linear in a text and its findings.
    """
    span = struct("start", "covered", "end", "replacement")
    gathered = (
        with_covered_offset(findings)
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list(span)))
    )
    name = unique_column_name(docs, "found")
    redacted = when(col(name).isNotNull(), _replace_spans(to_valid_utf8(), col(name)))
    marked = with_sparse_findings(docs, materialize(gathered), name)
    return marked.withColumn("text", coalesce(redacted, "text")).drop(name)


def _replace_spans(text: Column, found: Column) -> Column:
    """The text with its ordered findings replaced.

    ``substring`` walks to a position from the start of its input. So the text is cut into short
    blocks once, and each gap between findings is taken from the blocks that it touches.
    """

    def up_to_last_end(blocks: Column) -> Column:
        def up_to_end_of(one: Column) -> Column:
            first, last = (
                (one[at] / _BLOCK_CHARACTERS).cast("int") for at in ("covered", "start")
            )
            touched = array_join(F.slice(blocks, first + 1, last - first + 1), "")
            gap = substring(
                touched, one.covered % _BLOCK_CHARACTERS + 1, one.start - one.covered
            )
            return when(one.start >= one.covered, concat(gap, one.replacement))

        return array_join(transform(found, up_to_end_of), "")

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)
    # As the argument of a function, the blocks are not computed anew for each finding.
    head = transform(array(blocks), up_to_last_end)[0]
    return concat(head, substr(text, array_max(found["end"]) + 1))


def with_covered_offset(findings: DataFrame) -> DataFrame:
    """Add ``covered``: how far the findings reach that start earlier, or there and are longer."""
    earlier = (
        Window.partitionBy(DOCUMENT_KEY_COLUMNS)
        .orderBy("start", desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return findings.withColumn("covered", coalesce(F.max("end").over(earlier), lit(0)))
