"""The corpus jobs by name. Each takes ``(spark, folder)``, reads whole tables of the folder, and
applies one operator with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import byte_bpe, exact_dedup, language_id, licenses, line_dedup, mixing, near_dedup, quality, token_counts, toxicity
from ratelake.llm.tables import corpus_session, stored
from ratelake.sources.tables import read_table


# Scores from which a document counts as good, or as toxic.
QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.7


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(corpus_session(spark), folder, "documents")


def _fold(parts: int) -> Column:
    """A document's fold, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer(spark: SparkSession):
    return byte_bpe.load_bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, ignoring white space."""
    return exact_dedup.keep_one_per_text(_documents(spark, folder))


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, adding up to the count of the whole text."""
    return token_counts.count_by_line(_documents(spark, folder), tokenizer(spark))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text they decode to."""
    bpe = tokenizer(spark)
    ids = _documents(spark, folder).select("doc_id", byte_bpe.encode(bpe, F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.pack_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(bpe, F.col("ids")), 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: line counts and a digest."""
    docs = _documents(spark, folder).select("doc_id", "text")
    index = line_dedup.LineIndex(spark).insert(docs)
    return index.deduplicate(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, folder)
    model = spark.sparkContext.broadcast(language_id.learn(docs.where(_fold(3) != 1)))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language_id.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs = _documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0)
    model = spark.sparkContext.broadcast(quality.learn(docs, labels))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    docs = _documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1)
    model = spark.sparkContext.broadcast(toxicity.learn(docs, labels))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_THRESHOLD).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that all languages get the same number of tokens."""
    docs = _documents(spark, folder)
    model = mixing.learn_domains(docs, docs, "lang")
    profiles = stored(mixing.profile(docs, model, tokenizer(spark)).select("doc_id", "profile"))
    mix = mixing.solve(profiles, model, dict.fromkeys(model.domains, 1.0))
    return mixing.apply_mix(profiles, mix).select("doc_id", "mix.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicates(_documents(spark, folder), words=2)


def license_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names a license, and which licenses it has."""
    found = licenses.find_licenses(_documents(spark, folder))
    named = F.filter("places", lambda p: p["exact"])
    labels = [F.array_join(F.array_sort(F.array_distinct(p["label"])), ",") for p in (named, F.col("places"))]
    starts = named["first_word"]
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"), F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )
