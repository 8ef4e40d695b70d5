"""Readers for the files the jobs write: raw zone lines, per-document files, daily CSV."""

from __future__ import annotations

import csv
import io
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.replies import with_parsed_reply
from ratelake.operators.replies import parse_documents
from ratelake.session import checkpoint_dir
from ratelake.sinks.files import CSV_OPTIONS, CSV_READ_OPTIONS
from ratelake.sinks.layout import write_tasks

log = logging.getLogger(__name__)

LANDED_LINE = T.StructType([T.StructField("value", T.StringType()), T.StructField("run_date", T.DateType())])

# Column types of the validated files, bound by header name.
VALIDATED_TYPES = {"date": "timestamp", "base": "string", "currency": "string", "rate": "double"}


def read_landed_lines(
    spark: SparkSession, path: str, run_dates: list | None = None, with_unusable: bool = False
) -> DataFrame:
    """The raw zone (one document per line, folders run_date=...) as snapshot rows: run_date,
    date, base, rates. Only the folders of ``run_dates``, if given, are read. Lines that are not
    usable documents give no row; ``with_unusable`` keeps those without usable rates."""
    lines = spark.read.schema(LANDED_LINE).text(path)
    if run_dates is not None:
        lines = lines.where(F.col("run_date").isin(run_dates))
    return parse_documents(lines, "value", with_unusable).select("run_date", "date", "base", "rates")


# Endings of packed files, which only Spark's text reader unpacks.
PACKED = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")


def read_document_files(spark: SparkSession, path: str, folders: str = "run_date date", packed: bool = False) -> DataFrame:
    """Documents stored one per file under ``path``, each file read whole, in one scan.

    ``folders`` declares the columns that the folder names hold (``run_date=YYYY-MM-DD``). Returns the
    file path, these columns and ``value``, the file text. The text of packed files (``.gz`` and the like)
    is null; ``packed`` reads only these, and unpacks them.
    """
    file = F.col("_metadata.file_path").alias("file")
    if packed:
        files = spark.read.schema(f"value string, {folders}").option("pathGlobFilter", f"*.{{{','.join(PACKED)}}}").text(path, wholetext=True)
        return files.select(file, *[c for c in files.columns if c != "value"], "value")
    # The text reader takes several times as long to open a file.
    own = "path string, modificationTime timestamp, length long, content binary"
    files = spark.read.format("binaryFile").schema(f"{own}, {folders}").load(path)
    text = F.when(~is_packed("path"), F.col("content").cast("string")).alias("value")
    # Spark plans a task for every few dozen files, however small they are.
    return files.select(file, *files.columns[4:], text).coalesce(write_tasks(files))


def is_packed(file: str) -> Column:
    return F.col(file).rlike(rf"\.({'|'.join(PACKED)})$")


def scan_document_files(spark: SparkSession, path: str, folders: str = "run_date date") -> tuple[DataFrame, DataFrame]:
    """(snapshot rows, rejects) from one-document-per-file storage.

    Snapshot rows carry the file, the partition columns, date, base and rates, parsed by the
    reply rules (numbers as written). ``rejects`` lists files whose text is not one usable
    document, with the reason; they are counted, never fatal. Every file is read and parsed once.
    """
    checkpoint_dir(spark)

    def parse(files):
        return with_parsed_reply(files, "value", "doc").drop("value").checkpoint()

    parsed = parse(read_document_files(spark, path, folders))
    keep = [c for c in parsed.columns if c != "doc"]
    if not parsed.where(is_packed("file")).isEmpty():
        parsed = parsed.where(~is_packed("file")).unionByName(parse(read_document_files(spark, path, folders, packed=True)))
    good = parsed.where(F.col("doc.verdict").isNull()).select(
        *keep, F.col("doc.date").alias("date"), F.col("doc.base").alias("base"), F.col("doc.rates").alias("rates")
    )
    rejects = parsed.where(F.col("doc.verdict").isNotNull()).select(*keep, F.col("doc.verdict").alias("reason"))
    return good, rejects


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their headers. This reads the files once more;
    the driver gets one row per distinct header, with the names of its files."""
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path).select(name.alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    first = lines.where("start = 0").groupBy("file").agg(F.first("value").alias("header"))
    found = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return {tuple(next(csv.reader(io.StringIO(r.header)))): r.files for r in found}


def read_validated_csv(spark: SparkSession, path: str, header: list[str] | None = None) -> DataFrame:
    """Validated daily CSV files (folders run_date=...) with columns bound by header name.

    Files may order their columns differently: those with the same header are read together, with a
    declared schema in that order. With ``header``, the order that all files are known to have, the
    headers are not looked up first. Either way every header is checked while reading: a file that
    lacks one of the four names is refused instead of read by position.
    """
    groups = {tuple(header): [path]} if header else csv_headers(spark, path)
    if not groups:
        raise ValueError(f"no validated CSV data under {path}")
    frames = []
    for names, files in sorted(groups.items()):
        names = [c for c in names if c != "run_date"]
        missing = sorted(set(VALIDATED_TYPES) - set(names))
        if missing:
            raise ValueError(f"validated CSV header lacks columns {missing}: {names}")
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("run_date", T.DateType())])
        reader = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", False).option("basePath", path)
        frames.append(
            reader.schema(schema).csv(files if len(groups) > 1 else path).select(
                "run_date",
                F.try_to_timestamp("date", F.lit(CSV_OPTIONS["timestampFormat"])).alias("date"),
                "base",
                "currency",
                F.col("rate").cast("double").alias("rate"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


# The date that ends a file's name, before its extension.
DATED_NAME = r"(?<![0-9])([0-9]{4}-[0-9]{2}-[0-9]{2})\.[^.]*$"


def read_flat_archive(spark: SparkSession, path: str, run_dates: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Documents from one flat folder, each in a file whose name ends in its run date, such as
    ``quotes_17_2025-06-12.json``.

    Returns (run_date, file, value) per file, and the files without a valid date in their names. With
    ``run_dates`` only files with these dates are opened.
    """
    reader = spark.read
    if run_dates is not None:
        reader = reader.option("pathGlobFilter", "*{" + ",".join(sorted({str(d) for d in run_dates})) + "}.*")
    name = F.col("_metadata.file_name")
    files = reader.text(path, wholetext=True).select(F.try_to_date(F.regexp_extract(name, DATED_NAME, 1), "yyyy-MM-dd").alias("run_date"), name.alias("file"), "value")
    return files.where("run_date is not null"), files.where("run_date is null").select("file")
