"""The command line runs a read-only query and a refresh cycle."""

import os
import tempfile

from barforge.__main__ import main
from barforge.sources.warehouse import Warehouse


def test_query_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "candles")
    main(["query", "hourly_candles", "--data", sf0001, "--out", out], spark=spark)
    assert spark.read.parquet(out).count() > 0


def test_refresh_on_a_warehouse(spark, sf0001):
    wh = Warehouse.scratch(spark)
    wh.import_folder(sf0001, ("trades", "candles_1m"))
    main(["refresh", "--warehouse", wh.root, "--database", wh.database, "--as-of", "2025-11-17T00:00:00"], spark=spark)
    assert wh.read("candles_1m").count() > 0


def test_backfill_and_compact_commands(spark, sf0001):
    wh = Warehouse.scratch(spark)
    wh.import_folder(sf0001, ("candles_1m",))
    base = ["--warehouse", wh.root, "--database", wh.database]
    main(["backfill", *base, "--pages", sf0001, "--start-ms", "1762732800000", "--end-ms", "1763337600000"], spark=spark)
    before = sorted(map(tuple, wh.read("candles_1m").collect()), key=repr)
    dates = [d.isoformat() for d in wh.dates("candles_1m") if d is not None]
    main(["compact", *base, "--table", "candles_1m", "--dates", *dates], spark=spark)
    assert sorted(map(tuple, wh.read("candles_1m").collect()), key=repr) == before
