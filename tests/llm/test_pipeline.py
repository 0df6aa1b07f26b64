"""The corpus pipeline on small tables."""

import os

import corpus_pipeline


def test_stages_pass_documents_on(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns, name
        out = out.cache()
        assert 0 < out.select("doc_id").distinct().count() <= docs.count(), name
        assert out.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = out
    result = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert result.count() == docs.count()
    assert result.where("size(tokens) = 0").count() == 0


def test_one_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("alone")), (None, text("named")), (5, text("named")), (6, text("named") + " more"),
            (None, text("unnamed")), (None, text("unnamed") + " more"), (1, text("twice")), (1, text("twice")),
            (2, text("edited")), (2, text("edited") + " more"), (3, text("shared")), (3, text("id"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    got = sorted((r.text.split()[0], -1 if r.doc_id is None else r.doc_id) for r in kept)
    assert got == [("alone0", -1), ("edited0", 2), ("id0", 3), ("named0", 5), ("shared0", 3), ("twice0", 1), ("unnamed0", -1)]
