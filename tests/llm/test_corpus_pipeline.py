"""The whole pipeline over small invented documents, among them null, empty and repeated ones, and over an empty table."""

import random

import corpus_pipeline
from cardledger.session import fresh_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, texts):
    folder = fresh_folder(spark, "pipeline-test")
    docs = [(i, t, "en" if i % 2 else "de", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_clean_documents(spark):
    source = random.Random(1)
    words = ["".join(source.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    clean = [" ".join(source.choice(words) for _ in range(60)) for _ in range(40)]
    folder = write_tables(spark, [*clean, None, "", "123 456", clean[0], clean[1]])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert set(range(40)) <= {r.doc_id for r in docs.collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and not {r.doc_id for r in found} & {40, 41, 42} and any(r.ids for r in found)


def test_an_empty_table_gives_no_rows(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [])).count() == 0
