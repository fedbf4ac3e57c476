"""What each operator finds in the tables of a corpus: one function (spark, root) for each, where
``root`` holds documents, pages, labels and benchmark as Parquet."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm import (context_mixing, decontaminate, exact_dedup, hard_negatives, language, minhash, mixing, pii, quality, repeats, simhash,
                          token_alignment, warc)
from linkflow.session import Scratch


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, root, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = language.train(docs.where(~held_out), "text", "lang")
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(docs, "text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    sizes = (_read(spark, root, "documents")
             .select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("row"), "source", mixing.word_count(F.col("text")).alias("size")))
    mix = mixing.mix_sources(Scratch(spark, "mixing").write(sizes, "sizes"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def benchmark_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.match_benchmark(docs, "text", _read(spark, root, "benchmark"), "item_id", "text").drop("text")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, x: x - n)  # ends less starts
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size(F.array_distinct("found.items")).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(F.array_distinct("found.items")), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"), F.col("found.longest").alias("longest_match"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document, and the smallest id of the documents linked to it."""
    docs = _read(spark, root, "documents").select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    rows = simhash.group_near_copies(Scratch(spark, "fingerprints").write(docs, "fingerprints"))
    first = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "component").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays of those whose texts are equal but for white space."""
    docs = _read(spark, root, "documents").select(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"), exact_dedup.text_digest(F.col("text")).alias("digest"))
    return (exact_dedup.group_copies(Scratch(spark, "digests").write(docs, "digests"))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it reads back from WARC archives written from the pages."""
    path = f"{Scratch(spark, 'archives').base}/pages"
    warc.write_archives(_read(spark, root, "pages"), path, "page_id", "url", "html")
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(\d+)>$", 1).try_cast("long")
    return (warc.read_archives(spark, path, payloads=False).where("problem is null")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data of each kind every document has, and where."""
    found = pii.find(_read(spark, root, "documents").select("doc_id", "text"), "doc_id", "text")
    strict = F.filter("spans", lambda x: x["strict"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["strict"] & (x["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *[count(kind) for kind in pii.KINDS],
                        F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 5) == 0
    labels = _read(spark, root, "labels").select("doc_id", "quality").where(~held_out)
    weights = quality.train(docs.where(~held_out).join(labels, "doc_id"), "text", "quality")
    return (docs.select("doc_id", held_out.alias("held_out"), quality.score(docs, "text", weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document by word counts and by the bit-mixing model, both
    learned from six sevenths of the documents."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 7) == 2
    counts = Scratch(spark, "counts").write(context_mixing.count_tokens(docs.where(~held_out), "text"), "counts")
    scored, held = context_mixing.score(docs, "text", counts, context_mixing.train(docs.where(~held_out), "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(held.total).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    left = repeats.remove_repeats(_read(spark, root, "documents").select("doc_id", "text"), "doc_id", "text")
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_by_shingles(spark: SparkSession, root: str) -> DataFrame:
    """The smallest id of the documents that share at least 80 % of their pairs of words, directly or
    through others."""
    return (minhash.group_near_copies(_read(spark, root, "documents"), "doc_id", "text", words=2, percent=80)
            .withColumnRenamed("id", "doc_id"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece-wise tokenizer go together in every document.
    Their files lie in ``tokenizers``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(F.col("text"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    docs = Scratch(spark, "tokens").write(_read(spark, root, "documents").select("doc_id", aligned.alias("found")).select("doc_id", "found.*"), "aligned")
    strength = token_alignment.link_strength(docs, token_alignment.pair_counts(docs))
    return (docs.select("*", F.col("n_groups").alias("n_links"), strength.alias("strength"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "strength.n_best", "strength.count_sum", F.col("groups").alias("groups_sha256")))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th vector and each of its 5 nearest of the same label, the 3 nearest of other labels
    that score at least half and at most 95 % as high."""
    x = F.col("embedding")
    usable = F.col("label").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (_read(spark, root, "embeddings").where(usable)
               .select(F.col("vec_id").alias("id"), label.cast("long").alias("label"), F.transform(x, lambda v: F.floor(256 * v.cast("double"))).alias("vector")))
    return (hard_negatives.mine(vectors, F.col("id") % 50 == 0, positives=5, negatives=3, low=50, high=95)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
