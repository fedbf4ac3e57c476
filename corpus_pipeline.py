"""From raw documents to a training mix: known languages, no copies, no near copies, no benchmark
items, and sources mixed to their target weights.

Each stage takes (spark, docs, root) and returns documents with the columns it got; the last one
adds how much of each document to take. A stage's result is written before the next one reads it.
``docs`` needs doc_id, text, lang and source; other columns are carried along, whatever their names.
Without rows, every stage returns none. Repeated rows count as copies.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm import decontaminate, exact_dedup, language, mixing, simhash
from linkflow.session import Scratch


def _free(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _only(docs: DataFrame, keep: DataFrame) -> DataFrame:
    """One row of ``docs`` for each (id, mark) in ``keep``, where mark is the text's hash."""
    mark, id_ = _free(docs, "mark"), _free(docs, "id")
    keep = keep.select(F.col("id").alias(id_), F.col("mark").alias(mark))
    marked = docs.withColumn(mark, _mark())
    kept = marked.join(keep, marked["doc_id"].eqNullSafe(keep[id_]) & (marked[mark] == keep[mark]), "left_semi")
    return kept.dropDuplicates(["doc_id", mark]).drop(mark)


def _mark() -> Column:
    return F.xxhash64("text")


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and those without letters."""
    found = _free(docs, "found")
    labels, matrix = language.train(docs.where(F.col("lang").cast("string") != language.UNKNOWN), "text", "lang")
    # without labels, all texts with letters count as one language
    model = (labels, matrix) if labels else (["any"], np.zeros((len(matrix), 1)))
    return docs.withColumn(found, language.identify(docs, "text", model)).where(F.col(found)["lang"] != language.UNKNOWN).drop(found)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id; a null id comes last."""
    rows = docs.select(F.col("doc_id").alias("id"), _mark().alias("row"), exact_dedup.text_digest(F.col("text")).alias("digest"))
    groups = exact_dedup.group_copies(Scratch(spark, "digests").write(rows, "digests"))
    return _only(docs, groups.where((F.col("keep_id").eqNullSafe(F.col("id"))) & F.col("kept")).select("id", F.col("row").alias("mark")))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents whose SimHashes are linked by 3 or fewer bits, keep the one with the smallest id."""
    rows = docs.select(F.col("doc_id").alias("id"), _mark().alias("mark"), simhash.fingerprint(F.col("text")).alias("fingerprint"))
    groups = simhash.group_near_copies(Scratch(spark, "fingerprints").write(rows, "fingerprints"))
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "mark")).alias("first"))
    return _only(docs, first.select("first.id", "first.mark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or all words of a shorter one."""
    found = _free(docs, "found")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontaminate.match_benchmark(docs, "text", items, "item_id", "text", out=found).where(F.size(F.col(found)["spans"]) == 0).drop(found)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take as many words of each source as its weight asks for: documents of which the mix takes
    none go, and ``taken`` says how many words it takes of the others, repeats counted. Repeated
    rows are all taken like the one of them that is taken most."""
    row, size, taken = (_free(docs, name) for name in ("row", "size", "taken"))
    scratch = Scratch(spark, "mixing")
    tagged = scratch.write(docs.withColumns({row: F.xxhash64("doc_id", "text"), size: mixing.word_count(F.col("text"))}), "documents")
    mix = mixing.mix_sources(tagged.select(F.col("doc_id").alias("id"), F.col(row).alias("row"), F.col("source").cast("string"), F.col(size).alias("size")))
    kept = mix.where("taken > 0").groupBy(F.col("row").alias(row)).agg(F.max("taken").alias(taken))
    return tagged.join(kept, row).drop(row, size)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
