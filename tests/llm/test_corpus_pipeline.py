import os

import corpus_pipeline
from newsdesk.session import table_path


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(table_path(folder, "documents"))
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now <= ids
        ids = now
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[0] < 1000 and sizes[1] < sizes[0] and sizes[2] == sizes[1] and sizes[4] == sizes[3]
    assert docs.filter("n_tokens > 0").count() == sizes[4]


def test_odd_rows(spark, scratch):
    rows = [(1, None, None, None), (2, "", "a", "x"), (3, "one two", None, "x")] + [(i, "w " * 20, "a", "x") for i in (4, 5)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
