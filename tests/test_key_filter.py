"""Tests that key filters prune most rows before a shuffle without losing any matches."""

import pytest

from tests.support import assert_rows_equal
from touchcredit.operators import key_filter, skew
from touchcredit.operators.key_filter import BloomFilter, deduplicate


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr(
        "id", "IF(id = 0, NULL, concat('k', id)) AS key"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows):
    bloom_filter = BloomFilter.of(rows.filter("id % 10 = 0"), "key")
    candidates_df = bloom_filter.candidates(rows)
    unmatched_df = bloom_filter.others(rows)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() < 2_180
    assert sorted(
        row.id for row in candidates_df.union(unmatched_df).collect()
    ) == list(range(20_000))


def test_empty_bloom_filter_matches_no_rows(rows):
    bloom_filter = BloomFilter.of(rows.limit(0), "key")
    assert (
        bloom_filter.candidates(rows).isEmpty()
        and bloom_filter.others(rows).count() == 20_000
    )


def test_saturated_bloom_filter_respects_page_limit_and_preserves_results(
    rows, skewed, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_PAGES", 2)
    keys_df = rows.filter("id % 10 = 1")
    assert BloomFilter.of(keys_df, "key").pages.count() == 2
    assert_rows_equal(
        skew.semi_join(rows, keys_df, "key").select(*rows.columns), keys_df
    )


def test_semi_join_prefilters_rows_when_keys_exceed_broadcast_threshold(
    rows, skewed, monkeypatch
):
    join_input_counts = []
    original_lookup = skew.lookup

    def lookup_spy(facts_df, *args):
        join_input_counts.append(facts_df.count())
        return original_lookup(facts_df, *args)

    monkeypatch.setattr(skew, "lookup", lookup_spy)
    assert skew.semi_join(rows, rows.filter("id % 10 = 1"), "key").count() == 2_000
    assert 2_000 <= sum(join_input_counts) < 2_180


def test_deduplicate_drops_exact_duplicates_and_keeps_distinct_rows_per_key(rows):
    duplicates_df = rows.filter("id < 50")
    distinct_df = rows.filter("id < 500").union(
        duplicates_df.selectExpr("id + 1", "key")
    )
    assert_rows_equal(
        deduplicate(distinct_df.union(duplicates_df).union(duplicates_df), "key"),
        distinct_df,
    )
