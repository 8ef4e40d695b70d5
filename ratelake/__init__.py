"""ratelake: turn daily JSON snapshots of currency quotes into a clean rate history on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators plus readers, writers and
composite jobs built from them:

* ``ratelake.functions``: column expressions (strict rate and quote-date parsing, UTC days,
  reply-body parsing).
* ``ratelake.sources``: the quote service, landed documents, validated CSV files.
* ``ratelake.operators``: gating, flattening, cleaning, history loads and reports.
* ``ratelake.sinks``: raw zone, daily CSV files, Parquet and JDBC history tables.
* ``ratelake.plans``: composite jobs, and one function per named query taking
  ``(spark, folder)``.
* ``ratelake.streaming``: incremental versions of landing, cleaning and loading.
"""

__version__ = "0.1.0"
