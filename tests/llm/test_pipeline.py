import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_text
from touchcredit.llm.queries import resolve_tokenizer_path
from touchcredit.sources.workspace import create_small_dataframe

SHARED_PASSAGE = generate_text("shared", 60)
# The password and the navigation menus are synthetic test data.
INJECTED_DOCS = {
    1000: generate_text(1, 120).upper(),
    1001: f"{generate_text('a', 60)} {SHARED_PASSAGE}",
    1002: f"{SHARED_PASSAGE} {generate_text('b', 60)}",
    1003: f"{generate_text('c', 120)} password=k3Jd8sLq0Zx7Vb2N",
    1004: generate_text(2, 120),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_text(n, 120).replace(" ", " " if n % 4 else " | ")
        for n in range(300)
    } | INJECTED_DOCS
    docs = create_documents_df(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, corpus):
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")).decode
    expected = {n: generate_text(n, 120) for n in range(300) if n % 4}
    expected |= {1001: INJECTED_DOCS[1001], 1002: generate_text("b", 60)}
    expected[1003] = f"{generate_text('c', 120)} password=<SECRET>"
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()} == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    rows = [
        *INJECTED_DOCS.items(),
        (1, None),
        (2, ""),
        (None, "ba"),
        (3, generate_text(3, 50_000)),
    ] * 2
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = stage(spark, docs, corpus)
    result_rows = result_df.collect()
    assert 1001 in {row.doc_id for row in result_rows}
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        assert all(
            row.n_chars == len(row.text) for row in result_rows if row.text is not None
        )
    assert stage(spark, docs.limit(0), corpus).isEmpty()
