import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, generate_text, fetch_sql_rows
from tests.support import assert_rows_equal
from touchcredit.llm import queries
from touchcredit.llm.automaton import SuffixAutomaton
from touchcredit.llm.substring_dedup import remove_repeated_spans
from touchcredit.llm.words import Words


def split_words(text):
    return re.findall("[^ \t-\r]+", text or "")


def reference_dedup(rows, window_size):
    first_doc_by_span = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_span.setdefault(
                    " ".join(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window_size))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


def assert_matches_reference(spark, rows, window_size, **options):
    result_rows = remove_repeated_spans(
        create_documents_df(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert_rows_equal(actual, reference_dedup(rows, window_size))


def generate_overlapping_texts(count):
    """Generate (doc_id, text) rows from overlapping, variable-length passages of three source texts."""
    rng = random.Random(0)
    sources = [generate_text(n, 300).split() for n in range(3)]

    def sample_passage():
        start = rng.randrange(250)
        passage = rng.choice(sources)[start : start + rng.choice([20, 49, 50, 51, 120])]
        return rng.choice([" ", "\n", " \t"]).join(
            [*passage, generate_text(rng.random(), 3)]
        )

    return [
        (n, " ".join(sample_passage() for _ in range(3)))
        for n in rng.sample(range(-99, 999), count)
    ]


@given(
    passages=st.lists(st.text("abc", max_size=12), max_size=4),
    probe=st.text("abcd", max_size=20),
    before=st.integers(0, 4),
)
def test_matching_statistics_equal_brute_force(passages, probe, before):
    def longest_match_length(stop):
        indexed_text = "|".join(passages[:before])
        return max(
            stop - start
            for start in range(stop + 1)
            if probe[start:stop] in indexed_text
        )

    actual = SuffixAutomaton.of(enumerate(passages)).matching_statistics(probe, before)
    assert actual == [longest_match_length(stop) for stop in range(1, len(probe) + 1)]


@pytest.mark.parametrize("broadcast_bytes", [0, 50_000, 1 << 30])
def test_dedup_matches_reference_across_broadcast_thresholds(
    spark, skewed, broadcast_bytes
):
    rows = generate_overlapping_texts(150)
    rows += [(1000, None), (1001, ""), (1002, " \n"), rows[0], (rows[1][0], rows[2][1])]
    rows += [
        (1003, "ha " * 5000),
        (1004, "ha " * 50),
        (1005, f"{generate_text(7, 60)} é a " * 2),
    ]
    rows += [(n, generate_text(8, 70)) for n in range(2000, 2100)]
    assert_matches_reference(
        spark, rows, 50, shard_words=200, broadcast_bytes=broadcast_bytes
    )


def test_deduplicates_very_long_texts(spark):
    long_text = generate_text(0, 60_000)
    assert_matches_reference(
        spark, [(1, long_text), (2, long_text.replace(" bade ", " x "))], 50
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words, seed: original_hashes(words, seed) >> 63 * (seed < 2),
    )
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abcdef", k=60))) for n in range(60)]
    assert_matches_reference(spark, rows, 5, shard_words=50)


def test_preserves_remaining_text_and_other_columns(spark):
    unchanged = [(1, "a b c d"), (None, "a b c"), (5, None), (6, " x\n\ny ")]
    docs_df = create_documents_df(
        spark, [*unchanged, (2, "é\n\na b  c\ty z\n"), (3, "x b c d\n"), (4, "a b c")]
    )
    expected_df = create_documents_df(
        spark, [*unchanged, (2, "é\n\ny z\n"), (3, "x"), (4, "")]
    )
    assert_rows_equal(remove_repeated_spans(docs_df, 3, counts=False), expected_df)
    assert remove_repeated_spans(
        docs_df.limit(0).withColumnRenamed("kind", "n_words")
    ).isEmpty()


def test_corpus_dedup_matches_reference_sql(spark, data_dir):
    expected = fetch_sql_rows(data_dir, "documents", queries.REPEATED_SPANS_SQL)
    assert_rows_equal(queries.repeated_span_removal(spark, data_dir), expected)
