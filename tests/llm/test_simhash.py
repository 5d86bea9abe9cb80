import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows_equal
from touchcredit.llm import queries, simhash
from touchcredit.llm.gray_index import GrayIndex, gray_rank
from touchcredit.llm.tables import read_documents


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, max_distance):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.array([doc_id for doc_id, _ in rows])
    while (
        labels != (next_labels := np.where(adjacency, labels, labels.max()).min(1))
    ).any():
        labels = next_labels
    return list(
        zip([doc_id for doc_id, _ in rows], fingerprints.tolist(), labels.tolist())
    )


def perturb_text(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(rng.randint(0, 3)):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("radius", [0, 2, 5])
@pytest.mark.parametrize("size", [1, 4, 5, 3000])
def test_gray_index_finds_exactly_the_pairs_within_radius(size, radius):
    rng = np.random.default_rng(size)
    fingerprints = rng.choice(rng.integers(0, 2**64, 20, np.uint64), size)
    for _ in range(3):
        fingerprints ^= np.uint64(1) << rng.integers(0, 64, size, np.uint64)
    fingerprints = fingerprints[gray_rank(fingerprints).argsort()]
    batches = GrayIndex(fingerprints, fingerprints).search(
        fingerprints, radius, np.arange(size)
    )
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert actual == list(zip(*np.triu(within_radius).nonzero()))


@pytest.mark.parametrize("distance", [2, 4])
def test_groups_match_brute_force_across_many_shards(spark, skewed, distance):
    texts = [perturb_text(generate_text(n % 4, 150), n) for n in range(500)] + [
        generate_text(9, 50)
    ] * 200
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É a",
        "é a",
        "a\vb\fc d",
        generate_text(5, 70_000),
    ]
    rows = [*enumerate(texts, -5), (3, texts[8])]
    groups_df = simhash.find_near_duplicate_groups(
        create_documents_df(spark, rows), 3, distance, shard_size=8
    )
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    assert_rows_equal(unsigned_rows, reference_groups(rows, distance))


def test_corpus_groups_match_reference(spark, data_dir):
    rows = read_documents(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, fingerprint, label in reference_groups(rows, 2)
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)


def test_shingle_hash_matches_spark_xxhash64(spark):
    (spark_hash,) = spark.range(1).select(xxhash64(lit("a é c"))).first()
    assert simhash.fingerprint("A  é\nc".encode()) == spark_hash % 2**64


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    unique_rows = [
        (1, generate_text(1, 80), "a"),
        (4, None, None),
        (6, generate_text(2, 80), "b"),
    ]
    duplicates = [
        unique_rows[0],
        (2, generate_text(1, 80).upper(), "c"),
        (5, ""),
        (None, generate_text(2, 80)),
    ]
    docs_df = create_documents_df(spark, duplicates + unique_rows)
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df), create_documents_df(spark, unique_rows)
    )
    assert simhash.drop_near_duplicates(docs_df.limit(0)).isEmpty()
