"""The mix of sources as a whole, on made-up documents."""

from pyspark.sql import functions as F

from linkflow.llm import documents, mixing


def test_mix_does_not_depend_on_how_documents_are_stored(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "word " * (i * 7 % 300), (None, "a", "b", "c", "c", "c")[i % 6]) for i in range(2000)]
    docs = spark.createDataFrame([*rows, *rows[:20]], "doc_id long, text string, source string")
    found = []
    for parts in (1, 7):
        docs.repartition(parts, F.rand(parts)).write.parquet(f"{tmp_path}/{parts}/documents.parquet")
        found.append(sorted(tuple(map(str, r)) for r in documents.mixed_documents(spark, f"{tmp_path}/{parts}").collect()))
    assert found[0] == found[1] and len(found[0]) == len(rows) + 20


def test_taken_words_come_near_the_targets(spark, tmp_path):
    rows = [(i, "word " * (i * 13 % 400), "abcd"[i % 10 % 4]) for i in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = documents.mixed_documents(spark, str(tmp_path)).collect()
    sizes = {s: sum(i * 13 % 400 for i, _, t in rows if t == s) for s in "abcd"}
    wanted = mixing.targets(sizes)
    for s in "abcd":
        taken = [r for r in found if rows[r["doc_id"]][2] == s]
        assert abs(sum(r["taken"] for r in taken) - wanted[s]) < 200 and all(r["taken"] <= 3 * r["size"] for r in taken)
        assert {(r["source_size"], r["target"]) for r in taken} == {(sizes[s], float(wanted[s]))}
