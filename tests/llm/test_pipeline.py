"""The corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from linkflow.session import Scratch
from tests.llm.test_operators import texts


def test_missing_and_unknown_labels_drop_no_clean_document(spark):
    body = [t for t in texts(40, 60, 3)[:40] if t.strip()]
    for labels in ([None], ["und"], ["en", "und", None]):
        rows = [(i, t, labels[i % len(labels)]) for i, t in enumerate([*body, None, "123", ""])]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == list(range(len(body)))


def test_stages_keep_one_of_each_clean_document(spark):
    scratch = Scratch(spark, "test")
    body = [t for t in texts(60, 200, 9)[:60] if t.count(" ") > 60]
    item = " ".join(f"bench{i}" for i in range(12))
    rows = [*enumerate(body), (500, body[0]), (501, body[1].replace(" ", "  ")), (502, None), (503, "123"), (504, body[2] + " " + item), (None, body[3]), (2, body[2])]
    docs = spark.createDataFrame([(i, t, "en", f"s{k % 3}", "x", 1) for k, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, found string, size int")
    docs = scratch.write(docs)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch.base}/benchmark.parquet")
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs, empty = scratch.write(stage(spark, docs, scratch.base)), scratch.write(stage(spark, empty, scratch.base))
        assert set(columns) <= set(docs.columns) and empty.count() == 0
        if stage is corpus_pipeline.without_benchmark:
            assert sorted(r.doc_id for r in docs.collect()) == list(range(len(body)))
    assert docs.columns[-1] == "taken" and docs.where(F.col("taken") <= 0).count() == 0
