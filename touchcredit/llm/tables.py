"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

_SMALL_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(spark.read.parquet(f"{corpus_dir}/documents.parquet"))


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``doc_id`` and the ``quality`` and ``toxic`` labels. Not every document is labelled."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table only if it is too small to give each core an input split."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        docs.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else docs
    )
