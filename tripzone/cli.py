"""Command line: named queries, free metric requests, the weekly run, repairs and the place extract.

    python -m tripzone list
    python -m tripzone run daily_trip_metrics --tables /data/landed --out /data/out/daily
    python -m tripzone metrics total_trips,avg_fare --tables /data/landed --group-by pickup_zone__borough --from 2025-03-01
    python -m tripzone weekly --landing /data/trip-files --tables /data/landed --as-of 2025-12-10
    python -m tripzone reconcile --landing /data/trip-files --as-of 2025-12-10
    python -m tripzone extract-places --landing /data/place-files --slices /data/city-places

Output is written as Parquet (or CSV with a header) and replaces what was
there; without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os

from pyspark.sql import DataFrame, SparkSession

from tripzone.operators import reconcile, venues
from tripzone.plans import jobs, metric_queries, metrics, search_queries, trip_queries, zone_queries
from tripzone.session import table_path
from tripzone.sources.sinks import latest_version

STORE_SCHEMA = "id string, document string, zone_name string, borough string, embedding array<float>"
_MODULES = (trip_queries, metric_queries, zone_queries, search_queries, jobs)


def named_queries() -> dict:
    """Public functions of the query modules that take ``(spark, tables_dir)``."""
    out = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def metric_answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """One free metric request; trips outside the pickup dates, if any are given, don't count."""
    staged = trip_queries.staged_trips(spark, args.tables)
    for day, outside in ((args.first, "<"), (args.last, ">")):
        if day:
            staged = staged.where(f"not to_date(pickup_at) {outside} date'{day.isoformat()}'")
    tiers = zone_queries.zone_tiers(spark, args.tables) if "pickup_zone__" in args.group_by else None
    return metrics.query_metrics(staged, tiers, args.metrics, args.group_by, args.order_by, args.limit)


def weekly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The weekly run over landed trip files, on top of the newest vector store."""
    newest = latest_version(spark, table_path(spark, "vector_store"))
    store = spark.read.parquet(newest) if newest else spark.createDataFrame([], STORE_SCHEMA)
    return jobs.gated_vector_refresh(spark, args.table, args.landing, args.report, zone_queries.zone_mart(spark, args.tables), store)


def reconciled(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Months of the trip table beside their landed files; those that differ are reloaded."""
    return reconcile.reconcile_trip_table(spark, args.table, args.landing)


def extract_places(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Open city places from landed shard files that no earlier run has finished."""
    return venues.extract_city_places(spark, args.landing, None, args.slices).kept


def named(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return named_queries()[args.query](spark, args.tables)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tripzone", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the named queries")

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--as-of", type=dt.date.fromisoformat, help="day to run for, YYYY-MM-DD (default: today)")
    common.add_argument("--out", help="output path (replaced)")
    common.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    common.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    tables = {"required": True, "help": "folder holding {name}.parquet tables"}

    run = sub.add_parser("run", parents=[common], help="run one named query")
    run.add_argument("query")
    run.add_argument("--tables", **tables)
    run.set_defaults(answer=named)

    ask = sub.add_parser("metrics", parents=[common], help="answer one metric request")
    ask.add_argument("metrics", help=f"comma-separated: {', '.join(metrics.METRICS)}")
    ask.add_argument("--tables", **tables)
    ask.add_argument("--group-by", default="", help=f"comma-separated: {', '.join(metrics.DIMENSIONS)}")
    ask.add_argument("--order-by", default="", help="a requested name; a leading '-' means descending (--order-by=-NAME)")
    ask.add_argument("--limit", type=int, default=0)
    ask.add_argument("--from", dest="first", type=dt.date.fromisoformat, help="first pickup date")
    ask.add_argument("--to", dest="last", type=dt.date.fromisoformat, help="last pickup date")
    ask.set_defaults(answer=metric_answer)

    week = sub.add_parser("weekly", parents=[common], help="load new trip files, rebuild, check, refresh the vector store")
    week.add_argument("--landing", required=True, help="folder of monthly trip files")
    week.add_argument("--tables", required=True, help="folder holding place_records.parquet and zone_shapes.parquet")
    week.add_argument("--table", default="raw_trips", help="catalog table of raw trips")
    week.add_argument("--report", default="trip_quality_report", help="catalog table for the check report")
    week.set_defaults(answer=weekly)

    repair = sub.add_parser("reconcile", parents=[common], help="reload months of the trip table that differ from their files")
    repair.add_argument("--landing", required=True, help="folder of monthly trip files")
    repair.add_argument("--table", default="raw_trips", help="catalog table of raw trips")
    repair.set_defaults(answer=reconciled)

    extract = sub.add_parser("extract-places", parents=[common], help="extract city places from new shard files")
    extract.add_argument("--landing", required=True, help="folder of place shard files")
    extract.add_argument("--slices", required=True, help="folder for the slices and the list of finished shards")
    extract.set_defaults(answer=extract_places)

    args = parser.parse_args(argv)
    queries = named_queries()
    if args.cmd == "list":
        for name in sorted(queries):
            print(f"{name:36s} {(queries[name].__doc__ or '').strip().splitlines()[0] if queries[name].__doc__ else ''}")
        return
    if args.cmd == "run" and args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")
    if args.as_of:
        os.environ["TRIPZONE_AS_OF"] = args.as_of.isoformat()
    spark = SparkSession.builder.appName(f"tripzone-{args.cmd}").getOrCreate()
    try:
        df = args.answer(spark, args)
    except ValueError as e:
        parser.error(str(e))
    if args.out:
        w = df.write.mode("overwrite")
        (w.option("header", True).csv(args.out) if args.format == "csv" else w.parquet(args.out))
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
