"""Queries that run each operator with standard settings on the full tables of a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from touchcredit.llm import bpe, packing, sanitisation, secret_scan, simhash, spans
from touchcredit.llm.graph_search import find_nearest_neighbours
from touchcredit.llm.neighbour_graph import NeighbourGraph
from touchcredit.llm.quality import QualityModel, fit_quality_model
from touchcredit.llm.substring_dedup import remove_repeated_spans
from touchcredit.llm.tables import read_documents, read_embeddings, read_labels
from touchcredit.llm.threshold_search import top_inner_products
from touchcredit.llm.toxicity import fit_toxicity_model

DECISION_THRESHOLD = 0.7

# Brute-force DuckDB reference implementations of two of the queries.
TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
REPEATED_SPANS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_copy
    FROM windows
), covered AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary, packed=True)
    with_digests = encoded.withColumns(
        {
            "n_tokens": expr("length(token_ids) DIV 4"),
            "ids_sha256": sha2("token_ids", 256),
        }
    )
    decoded = bpe.decode(
        with_digests, vocabulary, keep=["doc_id", "n_tokens", "ids_sha256"]
    )
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credential spans per document, treating each as a repository owned by its source."""
    docs = read_documents(spark, data_dir)
    return spans.summarise_findings(
        docs, secret_scan.find_secrets(docs), list(secret_scan.BASE_RULES)
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products between every 20th vector and all other vectors."""
    vectors = read_embeddings(spark, data_dir)
    return top_inner_products(
        vectors, _sample_queries(vectors, every=20), k=20, scale=64
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal data (PII) and of terms that would disclose it."""
    docs = read_documents(spark, data_dir)
    return spans.summarise_findings(
        docs, sanitisation.find_personal_data(docs), list(sanitisation.ENTITY_KINDS)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th vector in a graph of all vectors."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        NeighbourGraph.build(vectors), _sample_queries(vectors, every=100), k=10
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return the position of each piece."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenise_and_split(read_documents(spark, data_dir), tokenizer_path)
    return packing.pack_pieces(pieces, with_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    return _predict_labels(docs, held_out, model.score())


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality classifier on the corpus, holding out a quarter of the labels for testing."""
    train_labels = read_labels(spark, data_dir).filter(~_in_fold(2, of=4))
    return fit_quality_model(read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with ``quality_model`` and flag whether its label was held out."""
    score = quality_model(spark, data_dir).score()
    return _predict_labels(read_documents(spark, data_dir), _in_fold(2, of=4), score)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that also occur in an earlier document.

    Returns each document's total and removed word counts, and a digest of its remaining text.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return remove_repeated_spans(docs, min_words=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def _sample_queries(vectors: DataFrame, every: int) -> DataFrame:
    sample = vectors.filter(col("vec_id") % every == 0)
    return sample.select(col("vec_id").alias("query_id"), "embedding")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predict_labels(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
