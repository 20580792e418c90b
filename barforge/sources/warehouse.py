"""The warehouse: the trade, candle and symbol tables as Spark catalog tables.

Fact tables are Parquet, partitioned by the UTC date of their time column
(``trade_date``, ``candle_date``), so retention drops whole dates and merges rewrite
only the dates they touch. The dimension ``assets`` is unpartitioned.

Tables are external: they live under the warehouse root on shared storage and are
(re-)registered in the session catalog by ``ensure_tables``, which also discovers
partitions written by earlier sessions. Rows are read and written only through
Spark: merges are checkpointed first (a plan may not overwrite what it reads),
then written with dynamic partition overwrite; whole expired dates are emptied
with a static partition overwrite that selects no rows and leave the catalog.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import schemas
from barforge.session import Intermediates, fresh_folder, materialize, use_utc
from barforge.sources.tables import read_table

TABLES = ("trades", "candles_1m", "assets")
# Derived tables a job keeps next to the main ones.
DERIVED_TABLES = ("trade_bars",)


class Warehouse:
    """Tables ``trades``, ``candles_1m`` and ``assets`` of one database at ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "market"):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        use_utc(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """A new, empty warehouse in a fresh folder under the shared checkpoint folder."""
        root = fresh_folder(spark, "barforge-warehouse")
        return cls(spark, root, database=f"barforge_{uuid.uuid4().hex[:12]}")

    # --- catalog ---------------------------------------------------------------

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _recover_partitions(self, table: str) -> None:
        """Register dates written by earlier sessions; a table folder that does not
        exist yet has none."""
        try:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        except Exception as err:
            if "does not exist" not in str(err) and "FileNotFound" not in str(err):
                raise

    def ensure_tables(self) -> list[str]:
        """Create each missing table empty with its fixed schema; leave existing data alone.

        Returns the tables that were created. Tables whose folder already holds data
        from an earlier session are registered over it and their dates discovered.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        created = []
        for table in (*TABLES, *DERIVED_TABLES):
            if self.exists(table):
                continue
            schema = schemas.TABLE_SCHEMAS[table]
            cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
            partition = ""
            if table in schemas.PARTITION_COLUMNS:
                part, _ = schemas.PARTITION_COLUMNS[table]
                cols.append(f"`{part}` date")
                # Overwrites replace only the dates they write; a fully specified
                # partition (as in drop_dates) still replaces just that date.
                partition = f"OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY ({part})"
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({', '.join(cols)}) USING parquet {partition} "
                f"LOCATION '{self.location(table)}'"
            )
            if partition:
                self._recover_partitions(table)
            created.append(table)
        return created

    # --- reads -----------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """The table's rows with its fixed columns (storage partition column dropped).

        The view is built from the catalog at call time; read again after a write."""
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        df = self.spark.table(self.name(table))
        return df.select(*[f.name for f in schemas.TABLE_SCHEMAS[table].fields])

    def read_dates(self, table: str, dates: list[dt.date]) -> DataFrame:
        """Rows of the given storage dates only; the filter prunes partitions."""
        part, _ = schemas.PARTITION_COLUMNS[table]
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        df = self.spark.table(self.name(table))
        if not dates:
            df = df.where(F.lit(False))
        else:
            df = df.where(F.col(part).isin(list(dates)))
        return df.select(*[f.name for f in schemas.TABLE_SCHEMAS[table].fields])

    def dates(self, table: str) -> list[dt.date | None]:
        """Storage dates present in a fact table (catalog metadata, one entry per date)."""
        part, _ = schemas.PARTITION_COLUMNS[table]
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        out = []
        for r in rows:
            value = r[0].split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
        return out

    # --- writes ----------------------------------------------------------------

    def _with_partition(self, table: str, df: DataFrame) -> DataFrame:
        cols = [f.name for f in schemas.TABLE_SCHEMAS[table].fields]
        if table not in schemas.PARTITION_COLUMNS:
            return df.select(*cols)
        part, source = schemas.PARTITION_COLUMNS[table]
        return df.select(*cols, F.to_date(F.col(source)).alias(part))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows."""
        self._with_partition(table, df).write.insertInto(self.name(table), overwrite=False)

    @Intermediates()
    def overwrite_dates(self, table: str, df: DataFrame, checkpointed: bool = False) -> None:
        """Replace the storage dates that ``df`` has rows for with those rows; other dates
        stay untouched. ``df`` is checkpointed first (unless the caller already did), so
        it may be derived from the table it replaces."""
        rows = self._with_partition(table, df)
        if not checkpointed:
            rows = materialize(rows)
        self._clustered(table, rows).write.insertInto(self.name(table), overwrite=True)

    def _clustered(self, table: str, rows: DataFrame) -> DataFrame:
        """Range-partition rows by (date, symbol, time) before a rewrite: every file then
        holds a narrow sorted slice, so symbol and time filters skip row groups, and a hot
        symbol is spread over several files instead of one task."""
        part, source = schemas.PARTITION_COLUMNS[table]
        # No explicit count: adaptive execution sizes the ranges from the data.
        return rows.repartitionByRange(part, "symbol", source).sortWithinPartitions(part, "symbol", source)

    @Intermediates()
    def replace(self, table: str, df: DataFrame) -> None:
        """Replace all rows of an unpartitioned table (checkpointed first)."""
        rows = materialize(self._with_partition(table, df))
        rows.write.insertInto(self.name(table), overwrite=True)

    def drop_dates(self, table: str, dates: list[dt.date]) -> None:
        """Remove whole storage dates: a static partition overwrite with no rows takes their
        files, then the catalog forgets them."""
        part, _ = schemas.PARTITION_COLUMNS[table]
        fields = schemas.TABLE_SCHEMAS[table].fields
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        for d in dates:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({part} = DATE'{d.isoformat()}') "
                f"SELECT {empty} WHERE false"
            )
        if dates:
            gone = ", ".join(f"PARTITION ({part} = DATE'{d.isoformat()}')" for d in dates)
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {gone}")

    # --- bootstrap -------------------------------------------------------------

    def import_folder(self, folder: str, tables=TABLES) -> None:
        """Load exported ``<table>.parquet`` files into empty warehouse tables."""
        self.ensure_tables()
        for table in tables:
            self.append(table, read_table(self.spark, folder, table))
