"""Command line: run a query or a warehouse job, e.g. under ``spark-submit``.

    python -m barforge query minute_candles --data /export --out /out/candles
    python -m barforge refresh --warehouse /wh --database market --as-of 2025-11-17T00:00:00
    python -m barforge backfill --warehouse /wh --pages /export --start-ms ... --end-ms ...
    python -m barforge backfill --warehouse /wh --url https://<api>/klines --symbols ORBXUSDT VELQUSDT --start-ms ... --end-ms ...
    python -m barforge ingest --warehouse /wh --landing /landing/records --checkpoint /cp/ingest
    python -m barforge compact --warehouse /wh --table trades --dates 2025-11-10 2025-11-11
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from barforge import schemas
from barforge.plans import jobs, queries
from barforge.sources.tables import read_table
from barforge.sources.warehouse import Warehouse

READ_ONLY = sorted(
    name for name, fn in vars(queries).items()
    if callable(fn) and getattr(fn, "__module__", None) == queries.__name__ and not name.startswith("_")
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="barforge", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a read-only query over a folder of exported tables")
    q.add_argument("name", choices=READ_ONLY)
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    for name in ("refresh", "backfill", "ingest", "compact"):
        s = sub.add_parser(name)
        s.add_argument("--warehouse", required=True)
        s.add_argument("--database", default="market")
    sub.choices["refresh"].add_argument("--as-of", required=True)
    origin = sub.choices["backfill"].add_mutually_exclusive_group(required=True)
    origin.add_argument("--pages", help="folder holding kline_pages.parquet, the responses stored earlier")
    origin.add_argument("--url", help="address of the exchange's kline endpoint")
    origin.add_argument("--fetcher", help="module:function that returns a page, for other kinds of endpoint")
    sub.choices["backfill"].add_argument("--symbols", nargs="+", help="default: all stored symbols, or the core ones for an endpoint")
    sub.choices["backfill"].add_argument("--start-ms", type=int, required=True)
    sub.choices["backfill"].add_argument("--end-ms", type=int, required=True)
    sub.choices["ingest"].add_argument("--landing", required=True, help="folder of landed topic record files")
    sub.choices["ingest"].add_argument("--checkpoint", required=True)
    sub.choices["ingest"].add_argument("--quarantine", required=True)
    sub.choices["compact"].add_argument("--table", choices=["trades", "candles_1m"], required=True)
    sub.choices["compact"].add_argument("--dates", nargs="+", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"barforge-{args.command}").getOrCreate()
    if args.command == "query":
        getattr(queries, args.name)(spark, args.data).write.mode("overwrite").parquet(args.out)
        return
    wh = Warehouse(spark, args.warehouse, args.database)
    wh.ensure_tables()
    if args.command == "refresh":
        jobs.refresh_cycle(wh, args.as_of).show(truncate=False)
    elif args.command == "backfill":
        if args.pages:
            pages = read_table(spark, args.pages, "kline_pages")
            counts = jobs.backfill_candles(wh, pages, args.symbols, args.start_ms, args.end_ms)
        else:
            origin = {"url": args.url} if args.url else {"fetcher": args.fetcher}
            symbols = args.symbols or schemas.CORE_SYMBOLS
            counts = jobs.backfill_from_endpoint(wh, symbols, args.start_ms, args.end_ms, **origin)
        counts.show(counts.count(), truncate=False)
    elif args.command == "ingest":
        from barforge.streaming import ingest
        from barforge.streaming.common import file_stream

        stream = file_stream(spark, args.landing, schemas.TRADE_RECORDS)
        ingest.ingest_trade_topic(wh, stream, args.quarantine, args.checkpoint)
    elif args.command == "compact":
        jobs.compact(wh, args.table, [dt.date.fromisoformat(d) for d in args.dates])


if __name__ == "__main__":
    main(sys.argv[1:])
