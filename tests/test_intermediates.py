"""Stored intermediate tables are deleted once they are used up, and only these."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barforge.operators import bars
from barforge.plans import jobs
from barforge.session import Intermediates, materialize, shared_dir
from barforge.sources.warehouse import Warehouse


def stored(spark):
    return {f for f in os.listdir(shared_dir(spark)) if f.startswith("materialized")}


def test_tables_of_a_block_go_and_kept_ones_stay(spark):
    before = stored(spark)
    outside = materialize(spark.range(3))
    with Intermediates() as outer:
        with Intermediates() as inner:
            materialize(spark.range(4))
            kept = inner.keep(materialize(spark.range(5)))
        assert kept.count() == 5 and len(stored(spark) - before) == 2
        early = materialize(spark.range(6))
        outer.delete(early)
        assert len(stored(spark) - before) == 2
    assert {os.path.basename(outside.stored_in)} == stored(spark) - before
    assert outside.count() == 3


def test_a_failed_job_leaves_nothing(spark):
    before = stored(spark)

    @Intermediates()
    def job():
        materialize(spark.range(3))
        raise ValueError("failed on purpose")

    for _ in range(2):
        with pytest.raises(ValueError):
            job()
    assert stored(spark) == before


def test_warehouse_jobs_leave_their_tables_only(spark, sf0001):
    wh = Warehouse.scratch(spark)
    wh.import_folder(sf0001, ("trades", "candles_1m"))
    candles = bars.minute_candles(wh.read("trades"))
    before = stored(spark)
    jobs.upsert_candles(wh, candles)
    jobs.reflag_high_volume(wh)
    assert jobs.refresh_cycle(wh, "2025-11-17T00:00:00").count() == 5
    assert stored(spark) == before


def test_large_rows_are_stored_in_small_row_groups(spark):
    """Else the memory of a task that reads or writes them grows with their number."""
    rows = spark.range(0, 12, 1, 1).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 1_000).alias("text"))
    with Intermediates():
        stored_rows = materialize(rows, large_rows=True)
        files = [pq.ParquetFile(f).metadata for f in Path(stored_rows.stored_in.removeprefix("file:")).glob("*.parquet")]
        assert [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)] == [4, 4, 4]
        assert stored_rows.where("length(text) = 64000").count() == 12
