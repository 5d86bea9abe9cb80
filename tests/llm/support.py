"""Helpers for building small test corpora. All text is synthetic."""

import random
from hashlib import sha256
from pathlib import Path

import duckdb

from touchcredit.sources.workspace import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "start end kind text_hash found kept copied shard rank label fold score owner_id".split()


def generate_text(seed, num_words):
    """Generate random words of one to four syllables. Short words repeat frequently."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [
        (*row, None)[:3] + ("extra",) * len(CONFLICTING_COLUMNS) for row in rows
    ]
    return create_small_dataframe(
        spark, padded_rows, f"doc_id long, text string, source string, {extra_schema}"
    )


def create_embeddings_df(spark, rows, id_col="vec_id"):
    schema = f"{id_col} long, embedding array<float>, vector int, rank int, node int, block int"
    return create_small_dataframe(spark, [(*row, 1, 2, 3, 4) for row in rows], schema)


def build_span_summary(doc_id, spans, kinds):
    """Return the document ID, per-kind counts and SHA-256 digest for (kind, start, end) spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return (doc_id, *counts, sha256(serialised.encode()).hexdigest())


def fetch_sql_rows(data_dir, table, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'")
    return connection.sql(sql).fetchall()
