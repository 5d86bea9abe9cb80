import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from touchcredit.llm.texts import ARROW_MAX_BYTES, ARROW_MAX_BYTES_KEY, map_texts


def get_arrow_batch_sizes(session):
    """Return the row count of each Arrow batch sent to Python for 100 texts of 100,000 bytes each."""

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = session.range(100, numPartitions=1).select(
        repeat(lit("a"), 100_000).alias("text")
    )
    return [
        row_count
        for (row_count,) in map_texts(texts_df, count_batch_rows, "rows long").collect()
    ]


def test_map_texts_limits_arrow_batch_size(spark):
    sizes = get_arrow_batch_sizes(spark.newSession())
    assert sum(sizes) == 100 and max(sizes) <= ARROW_MAX_BYTES // 100_000 + 1


def test_map_texts_respects_session_batch_size_config(spark):
    session = spark.newSession()
    session.conf.set(ARROW_MAX_BYTES_KEY, "32m")
    assert get_arrow_batch_sizes(session) == [100]
