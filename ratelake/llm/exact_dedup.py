"""Exact deduplication by sorting content.

Texts are compared without white space. Sampled splitters deal the normalised texts out by range,
an external sort puts equal ones next to each other, and neighbours are compared in full. Splitters
hold the beginning of a text and a hash of it all, so that no whole text leaves the executors. A text
that makes up a noticeable share of all rows is dealt over many cells, each sorted on its own;
the few results of its cells are then merged. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A text with more than one row in HOT_SHARE is dealt over CELLS cells. There are at most
# HOT_SHARE such texts; the frequent-items sketch that finds them has a fixed size.
HOT_SHARE = 5_000
TRACKED_TEXTS = 20_000
CELLS = 4096
# Characters of a text's beginning in the splitters.
START_CHARS = 24


def frequent_texts(keyed: DataFrame) -> list[int]:
    """Hashes of the texts that hold more than one row in HOT_SHARE."""
    found = keyed.agg(
        F.expr(f"approx_top_k(xxhash64(__text), {HOT_SHARE}, {TRACKED_TEXTS})").alias("items"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return [i["item"] for i in found["items"] or [] if i["count"] > 1 and i["count"] * HOT_SHARE > found["rows"]]


def keep_one_per_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256 (of the normalised text).

    Texts are equal when they are identical without white space; null counts as empty. Of equal
    texts the row with the longest original stays, then the one with the smallest id; a null id
    comes last. Rows that repeat both id and text are all marked alike, so repeated ids should be
    dropped before. Other columns are not read. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    place = F.struct((-F.length(text)).alias("l"), F.col(id_column).isNull().alias("n"), F.col(id_column).alias("id"))
    keyed = docs.select(
        F.col(id_column).alias("__id"), place.alias("__place"), F.translate(text, WHITE_SPACE, "").alias("__text")
    )
    hot = F.xxhash64("__text").isin(frequent_texts(keyed))
    cell = F.pmod(F.xxhash64("__id"), F.when(hot, F.lit(CELLS)).otherwise(F.lit(1)))
    start = F.left("__text", F.lit(START_CHARS))
    dealt = keyed.select("*", start.alias("__start"), F.xxhash64("__text").alias("__hash"), cell.alias("__cell"))
    sorted_cells = dealt.repartitionByRange("__start", "__hash", "__cell")
    neighbours = Window.partitionBy("__start", "__hash", "__cell", "__text")
    compared = sorted_cells.select(
        "__id",
        "__cell",
        hot.alias("__hot"),
        F.sha2(F.col("__text").cast("binary"), 256).alias("text_sha256"),
        F.min("__place").over(neighbours).alias("__first"),
        F.count(F.lit(1)).over(neighbours).alias("__size"),
    )
    checkpoint_dir(docs.sparkSession)
    compared = compared.checkpoint()  # without texts; read twice below
    merged = (
        compared.where("__hot")
        .groupBy("text_sha256", "__cell")
        .agg(F.min("__first").alias("__first"), F.first("__size").alias("__size"))
        .groupBy("text_sha256")
        .agg(F.min("__first").alias("__all_first"), F.sum("__size").alias("__all_size"))
    )
    keep = F.coalesce("__all_first", "__first")["id"]
    return compared.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("__id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("__all_size", "__size").alias("group_size"),
        F.col("__id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
