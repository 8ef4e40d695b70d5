"""One function per named query. Each takes ``(spark, folder)``, where ``folder`` holds the
feed's tables as ``<name>.parquet``, and returns a DataFrame. Queries that write files write
them to a new folder under the shared checkpoint folder and return what they read back."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.codes import unify_code
from ratelake.functions.text import parse_quote_ts, parse_rate, utc_day
from ratelake.operators import clean as clean_ops
from ratelake.operators import history as hist
from ratelake.operators import replies as reply_ops
from ratelake.operators import rates, reports
from ratelake.operators import snapshots as snap
from ratelake.plans import jobs
from ratelake.schemas import HISTORY
from ratelake.session import checkpoint_dir, configure, scratch_path
from ratelake.sinks.files import CSV_READ_OPTIONS, land_documents, write_daily_csv as write_daily_files
from ratelake.sinks import versions
from ratelake.sinks.history_table import load_history_batches, read_history, write_history
from ratelake.sources.files import read_landed_lines, read_validated_csv
from ratelake.sources.rest import fetch_quotes
from ratelake.sources.tables import read_table

# Column order of the validated CSV files this package writes (run_date is the folder).
WRITTEN_HEADER = ["date", "base", "currency", "rate"]

# Range of run dates picked by select_run_dates, both ends inclusive.
SELECT_START = dt.date(2023, 1, 1)
SELECT_END = dt.date(2024, 12, 31)
# Day of the rate_as_of lookup.
AS_OF_DAY = dt.date(2025, 6, 30)
# Currency that home_currency_rates restates the history in.
HOME_CURRENCY = "THB"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


def new_history(spark: SparkSession, start: DataFrame) -> str:
    """Name of a new history table that starts with the given rows, in a new folder."""
    name = f"ratelake_history_{uuid.uuid4().hex[:12]}"
    write_history(start, name, scratch_path(spark, "history"))
    return name


# Cleaning raw quote rows.


def drop_missing_rates(spark, folder):
    """Raw quote rows whose rate is present: not null, blank or the na sentinel."""
    return clean_ops.drop_missing_rates(_table(spark, folder, "flat_quotes"))


def dedupe_quotes(spark, folder):
    """Raw quote rows once each, comparing all six columns exactly."""
    return clean_ops.dedupe_quotes(_table(spark, folder, "flat_quotes"))


def parse_rate_text(spark, folder):
    """Every distinct rate text with its numeric value, or null when it is not a number."""
    texts = _table(spark, folder, "flat_quotes").select("rate").distinct()
    return texts.select("rate", parse_rate("rate").alias("value"))


def parse_quote_dates(spark, folder):
    """Every distinct quote date text with its UTC instant and UTC day, or nulls."""
    texts = _table(spark, folder, "flat_quotes").select("date").distinct()
    ts = parse_quote_ts("date")
    return texts.select("date", ts.alias("quote_ts"), utc_day(ts).alias("quote_day"))


def clean_quotes(spark, folder):
    """Validated quotes: missing, repeated, malformed and non-positive rates dropped, typed."""
    return clean_ops.clean_quotes(_table(spark, folder, "flat_quotes"))


def clean_quotes_finite(spark, folder):
    """As clean_quotes, also dropping NaN and infinite rates."""
    return clean_ops.clean_quotes(_table(spark, folder, "flat_quotes"), finite_only=True)


def clean_reject_counts(spark, folder):
    """Per run date, the rows each cleaning stage removes and the rows kept."""
    return clean_ops.clean_reject_counts(_table(spark, folder, "flat_quotes"))


def rate_conflicts(spark, folder):
    """Quote keys one run reports with more than one distinct rate after cleaning."""
    return clean_ops.rate_conflicts(clean_ops.clean_quotes(_table(spark, folder, "flat_quotes")))


# Daily CSV files.


def write_daily_csv(spark, folder):
    """Validated quotes written as one CSV file per run date, read back."""
    validated = _table(spark, folder, "validated_quotes").select("run_date", *WRITTEN_HEADER)
    out = scratch_path(spark, "validated")
    write_daily_files(validated, out)
    return read_validated_csv(spark, out, header=WRITTEN_HEADER)


# Replies of the quote service.


def fetch_latest_quotes(spark, folder):
    """Every scheduled request fetched from the quote service, one row per attempt. A service that
    asks for a key gets the one in the executors' environment variable QUOTE_SERVICE_KEY."""
    requests = _table(spark, folder, "fetch_requests")
    return fetch_quotes(requests, key_env="QUOTE_SERVICE_KEY", timeout=5.0)


def validate_responses(spark, folder):
    """A verdict per reply: accepted (null) or the first reason it is unusable."""
    return reply_ops.validate_responses(_table(spark, folder, "quote_responses"))


def response_reject_counts(spark, folder):
    """Replies per run date and verdict."""
    return reply_ops.response_reject_counts(_table(spark, folder, "quote_responses"))


def fetch_outcomes_by_day(spark, folder):
    """Per run date: requests, attempts, successes, failures and late replies."""
    return reply_ops.fetch_outcomes_by_day(
        _table(spark, folder, "fetch_requests"), _table(spark, folder, "quote_responses")
    )


def parse_snapshot_bodies(spark, folder):
    """Accepted replies as snapshot rows: date, base and rates as text."""
    return reply_ops.parse_snapshot_bodies(_table(spark, folder, "quote_responses"))


def land_raw_snapshots(spark, folder):
    """Accepted replies landed in the raw zone, one document per line by run date."""
    docs = reply_ops.accepted_documents(_table(spark, folder, "quote_responses"))
    checkpoint_dir(spark)
    docs = docs.checkpoint()  # landed and returned, but judged once
    land_documents(docs, scratch_path(spark, "raw"))
    return docs


def scan_landed_lines(spark, folder):
    """The raw zone read back into snapshot rows."""
    docs = reply_ops.accepted_documents(_table(spark, folder, "quote_responses"))
    raw = scratch_path(spark, "raw")
    land_documents(docs, raw)
    return read_landed_lines(spark, raw)


# Snapshot documents.


def structure_gate(spark, folder):
    """Per document, the number of rates entries and whether it passes."""
    return snap.structure_gate(_table(spark, folder, "snapshot_docs"))


def flatten_rates(spark, folder):
    """One untyped row per document and currency."""
    docs = _table(spark, folder, "snapshot_docs")
    return snap.flatten_rates(docs, keep=("doc_id", "run_date", "date", "base"))


def select_run_dates(spark, folder):
    """Documents landed in a range of run dates (folder date, not quote date)."""
    return snap.select_run_dates(_table(spark, folder, "snapshot_docs"), SELECT_START, SELECT_END)


def run_date_lag(spark, folder):
    """Documents per difference between run date and quote day."""
    return snap.run_date_lag(_table(spark, folder, "snapshot_docs"))


def raw_to_validated(spark, folder):
    """Documents flattened, cleaned and written as one CSV file per run date, read back."""
    docs = _table(spark, folder, "snapshot_docs")
    out = scratch_path(spark, "validated")
    validated = jobs.raw_to_validated(docs, out, rejects_path=scratch_path(spark, "gate-rejects"))
    validated.unpersist()
    return read_validated_csv(spark, out, header=WRITTEN_HEADER)


def export_uncleaned(spark, folder):
    """Documents flattened without cleaning and written as CSV by run date, read back."""
    docs = _table(spark, folder, "snapshot_docs")
    out = scratch_path(spark, "uncleaned")
    jobs.export_uncleaned(docs, out)
    return (
        spark.read.schema("date string, base string, currency string, rate string, run_date date")
        .options(**CSV_READ_OPTIONS)
        .csv(out)
        .select("run_date", "date", "base", "currency", "rate")
    )


# Conforming and loading the history.


def conform_quotes(spark, folder):
    """Validated quotes in the history table's types (UTC day, 4-byte float)."""
    return hist.conform(_table(spark, folder, "validated_quotes"))


def batch_dates(spark, folder):
    """The distinct quote days a batch holds: the days a load replaces."""
    return hist.batch_dates(_table(spark, folder, "validated_quotes"))


def preview_batch(spark, folder):
    """The first five conformed rows in a repeatable order."""
    conformed = hist.conform(_table(spark, folder, "validated_quotes"))
    return hist.preview(conformed).select("run_date", "date", "base", "currency", "rate")


def latest_run_wins(spark, folder):
    """Per quote day, the rows of the latest run carrying it."""
    return hist.latest_run_wins(hist.conform(_table(spark, folder, "validated_quotes")))


def latest_run_per_base(spark, folder):
    """Per quote day and base, the rows of the latest run carrying them."""
    conformed = hist.conform(_table(spark, folder, "validated_quotes"))
    return hist.latest_run_wins(conformed, hist.DAY_AND_BASE_KEYS)


def replace_by_date(spark, folder):
    """The history table merged with the latest-run batch, replacing whole days."""
    batch = latest_run_wins(spark, folder)
    return hist.replace_by_keys(_table(spark, folder, "rate_history"), batch, hist.DAY_KEYS)


def replace_by_date_and_base(spark, folder):
    """The history table merged with the per-base batch, replacing (day, base) pairs."""
    batch = latest_run_per_base(spark, folder)
    return hist.replace_by_keys(_table(spark, folder, "rate_history"), batch, hist.DAY_AND_BASE_KEYS)


def replay_loads_in_order(spark, folder):
    """The history after replaying every run date's load in run-date order."""
    batches = hist.conform(_table(spark, folder, "validated_quotes"))
    return hist.replay_in_order(_table(spark, folder, "rate_history"), batches)


def validated_to_history(spark, folder):
    """The history table after loading every run date's batch in order."""
    history = new_history(spark, _table(spark, folder, "rate_history"))
    jobs.validated_to_history(spark, _table(spark, folder, "validated_quotes"), history)
    return read_history(spark, history)


def load_history_table(spark, folder):
    """The history table after loading the latest run's batch."""
    history = new_history(spark, _table(spark, folder, "rate_history"))
    batch = hist.conform(hist.latest_run_batch(_table(spark, folder, "validated_quotes")))
    load_history_batches(spark, history, batch)
    return read_history(spark, history)


def publish_to_targets(spark, folder):
    """Two history tables loaded in turn with the same batches."""
    start = _table(spark, folder, "rate_history")
    targets = [new_history(spark, start), new_history(spark, start)]
    jobs.publish(spark, _table(spark, folder, "validated_quotes"), targets)
    frames = [read_history(spark, p).select(F.lit(i).alias("target"), "*") for i, p in enumerate(targets, 1)]
    return frames[0].unionByName(frames[1])


def end_to_end_run(spark, folder):
    """The whole daily flow on raw replies, ending with the loaded history table."""
    return jobs.daily_run(
        spark,
        _table(spark, folder, "quote_responses"),
        raw_path=scratch_path(spark, "raw"),
        validated_path=scratch_path(spark, "validated"),
        history=new_history(spark, _table(spark, folder, "rate_history")),
    )


def rebuild_history_from_raw(spark, folder):
    """The history rebuilt afresh from every landed document."""
    history = new_history(spark, spark.createDataFrame([], HISTORY))
    jobs.rebuild_history(spark, _table(spark, folder, "snapshot_docs"), history)
    return read_history(spark, history)


def history_load_changes(spark, folder):
    """Every row that loading the validated quotes would remove from or add to the history."""
    batches = hist.conform(_table(spark, folder, "validated_quotes"))
    return hist.load_changes(_table(spark, folder, "rate_history"), batches)


def versioned_history(spark, folder):
    """Every row the history ever held, with the run dates that brought and replaced it."""
    path = scratch_path(spark, "versions")
    versions.start_versions(_table(spark, folder, "rate_history"), path)
    versions.add_versions(hist.conform(_table(spark, folder, "validated_quotes")), path)
    return versions.read_versions(spark, path)


def backfill_missing_quotes(spark, folder):
    """The history table after filling the days and bases it lacked from landed documents."""
    history = new_history(spark, _table(spark, folder, "rate_history"))
    jobs.backfill_history(spark, _table(spark, folder, "snapshot_docs"), history)
    return read_history(spark, history)


def unify_currency_codes(spark, folder):
    """Validated quotes with every base and currency in one spelling."""
    validated = _table(spark, folder, "validated_quotes")
    return validated.select("run_date", "date", unify_code("base").alias("base"), unify_code("currency").alias("currency"), "rate")


def quarantine_suspect_quotes(spark, folder):
    """Validated quotes set aside because their rate is far off their pair's history."""
    validated = _table(spark, folder, "validated_quotes")
    suspects, _ = jobs.quarantine_quotes(validated, _table(spark, folder, "rate_history"), scratch_path(spark, "quarantine"))
    return suspects


# Reports.


def daily_run_report(spark, folder):
    """Per run date: replies, landed documents, entries, quotes, and what still stands of them."""
    return jobs.run_report(_table(spark, folder, "quote_responses"))


def home_currency_rates(spark, folder):
    """The history restated in the home currency, whatever base was quoted."""
    return rates.rates_in(_table(spark, folder, "rate_history"), HOME_CURRENCY)


def cross_rate_check(spark, folder):
    """Pairs quoted both ways on a day, and whether the two rates agree."""
    return rates.cross_rate_check(_table(spark, folder, "rate_history"))


def monthly_rates(spark, folder):
    """Average, lowest, highest and closing rate of every pair per month."""
    return rates.monthly_rates(_table(spark, folder, "rate_history"))


def refused_run_dates(spark, folder):
    """Run dates whose batch a history load refuses, with what they hold."""
    return reports.refused_run_dates(_table(spark, folder, "validated_quotes"))


def rate_history_summary(spark, folder):
    """Per base: first and last day, days present and currencies ever quoted."""
    return reports.rate_history_summary(_table(spark, folder, "rate_history"))


def rerun_dates(spark, folder):
    """Quote days delivered by more than one run."""
    return reports.rerun_dates(_table(spark, folder, "validated_quotes"))


def history_duplicates(spark, folder):
    """History keys held more than once."""
    return reports.history_duplicates(_table(spark, folder, "rate_history"))


def history_gaps(spark, folder):
    """Per base, runs of days missing between its first and last day."""
    return reports.history_gaps(_table(spark, folder, "rate_history"))


def currency_drift(spark, folder):
    """Currencies added or removed between consecutive days of each base."""
    return reports.currency_drift(_table(spark, folder, "rate_history"))


def daily_coverage(spark, folder):
    """Per day and base: currencies quoted, rows and missing rates."""
    return reports.daily_coverage(_table(spark, folder, "rate_history"))


def rate_as_of(spark, folder):
    """Per base and currency, the latest rate on or before the lookup day."""
    return reports.rate_as_of(_table(spark, folder, "rate_history"), AS_OF_DAY)


def latest_rates(spark, folder):
    """Per base and currency, the rate on the latest day held."""
    return reports.latest_rates(_table(spark, folder, "rate_history"))


# Incremental jobs, each run over everything available now.


def stream_clean_quotes(spark, folder):
    """Raw quote rows cleaned as a stream into the validated zone."""
    from ratelake.streaming.clean_stream import stream_clean_quotes as run
    from ratelake.streaming.sources import table_glob

    configure(spark)
    return run(
        spark,
        table_glob(folder, "flat_quotes"),
        zone=scratch_path(spark, "validated-zone"),
        checkpoint=scratch_path(spark, "stream-checkpoint"),
    )


def stream_land_responses(spark, folder):
    """Replies gated as a stream and landed once each."""
    from ratelake.streaming.land_stream import stream_land_responses as run
    from ratelake.streaming.sources import table_glob

    configure(spark)
    return run(
        spark,
        table_glob(folder, "quote_responses"),
        zone=scratch_path(spark, "raw-zone"),
        checkpoint=scratch_path(spark, "stream-checkpoint"),
    )


def incremental_snapshot_load(spark, folder):
    """Documents folded as a stream into the history table, once each."""
    from ratelake.streaming.history_stream import incremental_snapshot_load as run
    from ratelake.streaming.sources import table_glob

    start = _table(spark, folder, "rate_history")
    return run(
        spark,
        table_glob(folder, "snapshot_docs"),
        start=start,
        history=new_history(spark, start),
        state=scratch_path(spark, "fold-state"),
        checkpoint=scratch_path(spark, "stream-checkpoint"),
    )


def live_rate_board(spark, folder):
    """The newest valid quote of every pair, from replies read as a stream."""
    from ratelake.streaming.board_stream import live_rate_board as run
    from ratelake.streaming.sources import table_glob

    configure(spark)
    return run(
        spark,
        table_glob(folder, "quote_responses"),
        board=f"ratelake_board_{uuid.uuid4().hex[:12]}",
        checkpoint=scratch_path(spark, "stream-checkpoint"),
        folder=scratch_path(spark, "board"),
    )
