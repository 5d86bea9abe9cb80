"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input schema, including extra columns, and update ``n_chars`` where the text
changed. Null text is treated as empty, nulls in other columns are passed through, and empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchcredit.llm import packing, queries, secret_scan, simhash, substring_dedup
from touchcredit.llm.tables import read_documents
from touchcredit.llm.texts import unique_column_name
from touchcredit.sources.workspace import materialize_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the corpus quality classifier, scoring each on its own text."""
    return queries.quality_model(spark, sf_dir).keep_good(
        docs, queries.DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, with the smallest ID. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a smaller ID. Keep emptied rows."""
    return _apply_text_transform(
        docs, partial(substring_dedup.remove_repeated_spans, min_words=50, counts=False)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders: one for real secrets, another for common examples."""
    return _apply_text_transform(docs, secret_scan.redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack the pieces, with their token IDs, into 1,024-token sequences."""
    return packing.pack_pieces(
        packing.tokenise_and_split(
            docs, queries.resolve_tokenizer_path("byte_bpe_50k.json")
        )
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _apply_text_transform(docs: DataFrame, transform) -> DataFrame:
    """Apply a text transform and recompute ``n_chars`` for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_length_col = unique_column_name(docs, "length_before")
    length = F.length("text")
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )
