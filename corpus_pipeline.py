"""From raw documents to a tokenized training mix.

Each stage takes the documents that the stage before it left, and writes its own:

1. quality: documents that are likely of poor quality go;
2. lines: lines that an earlier document holds too are removed;
3. near_duplicates: one document of each group of near-duplicates stays;
4. mix: documents in scarce languages are repeated, none is lost;
5. tokens: every text is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import byte_bpe, line_dedup, mixing, near_dedup, quality
from ratelake.llm.queries import QUALITY_THRESHOLD, tokenizer
from ratelake.llm.tables import corpus_session, stored
from ratelake.operators.joins import bounded_broadcast
from ratelake.sources.tables import read_table

# A language's weight in the mix is its share of the tokens to this power: below 1, scarce ones gain.
BALANCE = 0.7


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold. A null text is scored like an empty one, and
    repeated rows alike; without labels every document scores 0.5 and stays."""
    corpus_session(spark)
    model = spark.sparkContext.broadcast(quality.learn(docs, read_table(spark, folder, "labels")))
    return docs.where(quality.score(model, F.col("text")) >= QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines of earlier ones. Documents of which nothing is left go; those that were
    null or empty before stay, as empty texts. Rows that repeat an id count as one document."""
    corpus_session(spark)
    cleaned = line_dedup.LineIndex(spark).insert(docs).deduplicate(docs)
    left = cleaned.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word runs. Texts
    without words are in no group and stay."""
    corpus_session(spark)
    groups = near_dedup.near_duplicates(docs)
    return docs.join(bounded_broadcast(groups.where("not kept").select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that each language reaches its weight. Null and empty texts stay once or more,
    and rows without a language are mixed by what their text looks like. Without any known language, the
    documents stay as they are."""
    corpus_session(spark)
    if docs.where("lang is not null and length(text) > 0").isEmpty():
        return docs
    model = mixing.learn_domains(docs, docs.where(F.length("text") > 0), "lang")
    # Kept as one column, the documents' own cannot clash with those of the mix.
    held = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "lang", "text")
    profiles = stored(mixing.profile(held, model, tokenizer(spark)).drop("text"))
    sizes = profiles.where("lang is not null").groupBy("lang").agg(F.sum("profile.tokens").alias("n")).where("n > 0").collect()
    weights = {r.lang: r.n**BALANCE for r in sizes if r.lang in model.domains}
    mixed = mixing.apply_mix(profiles, mixing.solve(profiles, model, weights, least=1.0))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies")))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids; null and empty texts have none."""
    corpus_session(spark)
    return docs.withColumn("token_ids", byte_bpe.encode(tokenizer(spark), F.col("text")))


STAGES = [
    ("quality", drop_poor),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_languages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
