"""The corpus pipeline on landed documents, odd ones included."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_each_stage_takes_effect(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == [*docs.columns, "shard"]
    counts = {r.doc_id: r["count"] for r in done.groupBy("doc_id").count().collect()}
    assert 0 < len(counts) < docs.count() and max(counts.values()) <= corpus_pipeline.MOST_COPIES
    assert done.select("doc_id", "shard").distinct().count() == len(counts)
    assert done.join(docs, ["doc_id", "text"], "left_anti").count() == 0
