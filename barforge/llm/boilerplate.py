"""Removal of lines that many sites share.

Every line's hash gets a HyperLogLog sketch of the sites it stands on; sketches merge by
aggregation, so a line on every page costs one small row per task. Lines estimated well
above the threshold are boilerplate, those well below are not, and those near it get an exact
count of distinct sites.

A text of such lines alone is a copy of a syndicated text if its lines also stand together on that many
sites. It stays whole, for near-duplicate removal to deal with; otherwise the text would vanish
from every site. Every other text loses its shared lines, however little remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.columns import text_key, unused
from barforge.session import materialize


def line_key(line: Column) -> Column:
    """A hash of the line without its outer white space; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(lines: DataFrame, sites: int, precision: int = 10) -> DataFrame:
    """The values of ``line`` that stand on at least ``sites`` different values of ``site``. A null site counts for none.

    ``lines`` is read twice and should be stored. ``precision`` is the base-2 logarithm of a sketch's buckets.
    Within four standard errors of the threshold the sketch doesn't decide.
    """
    margin = 4 * 1.04 / 2 ** (precision / 2)
    about = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(precision))).alias("about"))
    about = materialize(about.where(F.col("about") >= int(sites * (1 - margin))))
    sure = about.where(F.col("about") > sites * (1 + margin)).select("line")
    near = about.where(F.col("about") <= sites * (1 + margin)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("n")).where(F.col("n") >= sites)
    return materialize(sure.union(exact.select("line")))


def copied_sets(texts: DataFrame, sites: int) -> DataFrame:
    """The sets of shared lines (``set``) that are whole texts and stand together on at least ``sites`` sites, with or without other lines.

    ``texts`` has a row for each text and site: ``set`` (a key of the shared lines), ``shared`` (the lines)
    and ``bare`` (whether the text has no other lines).
    """
    placed = materialize(texts.groupBy("set", "site").agg(F.first("shared").alias("shared"), F.bool_or("bare").alias("bare")))
    sets = materialize(placed.groupBy("set").agg(F.first("shared").alias("shared"), F.bool_or("bare").alias("bare"), F.count("site").alias("n")))
    enough = (F.col("n") >= sites) | (F.size("shared") == 1)
    # Sets that are too rare by themselves may be parts of others. Those that hold a set also hold its rarest line.
    lines = materialize(sets.select("set", F.explode("shared").alias("line")))
    rare = lines.join(sets.where(F.col("bare") & ~enough).select("set"), "set", "left_semi")
    rare = rare.join(lines.groupBy("line").agg(F.count("*").alias("n")), "line").groupBy("set").agg(F.min_by("line", "n").alias("line"))
    pairs = rare.join(lines.select("line", F.col("set").alias("holder")), "line").join(sets.select("set", "shared"), "set")
    pairs = pairs.join(sets.select(F.col("set").alias("holder"), F.col("shared").alias("held")), "holder")
    pairs = pairs.where(F.size(F.array_except("shared", "held")) == 0).select("set", "holder")
    together = pairs.join(placed.select(F.col("set").alias("holder"), "site"), "holder").groupBy("set").agg(F.countDistinct("site").alias("n"))
    return materialize(sets.where(F.col("bare") & enough).select("set").union(together.where(F.col("n") >= sites).select("set")))


def remove_shared_lines(docs: DataFrame, sites: int = 10, site: str = "source", removed: str | None = None) -> DataFrame:
    """``docs`` without the lines of ``text`` that stand on at least ``sites`` different sites.

    Rows, other columns, null texts, blank lines and copies of syndicated texts stay. With ``removed``, a column of that name counts
    the lines taken from each document.
    """
    lines = docs.where("text is not null").select(
        text_key(F.col("text")).alias("key"), F.col(site).cast("string").alias("site"),
        F.array_compact(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("lines"),
    )
    lines = materialize(lines.select("key", "site", F.size("lines").alias("n_lines"), F.explode("lines").alias("line")))
    found = lines.join(shared_lines(lines.select("line", "site"), sites), "line", "left_semi")
    # At most as many entries as the text has different lines.
    found = found.groupBy("key", "site").agg(F.sort_array(F.collect_set("line")).alias("shared"), F.first("n_lines").alias("n_lines"))
    found = materialize(found.select("key", "site", "shared", F.struct(F.xxhash64("shared").alias("a"), F.xxhash64(F.lit(1), "shared").alias("b")).alias("set"), (F.size("shared") == F.col("n_lines")).alias("bare")))
    copied = copied_sets(found, sites).withColumn("bare", F.lit(True))
    key, taken = unused(docs, "_text_key"), unused(docs, "_shared")
    found = found.join(copied, ["set", "bare"], "left_anti").groupBy(F.col("key").alias(key)).agg(F.first("shared").alias(taken))
    found = materialize(found)

    joined = docs.withColumn(key, text_key(F.col("text"))).join(found, key, "left")
    every = F.split("text", "\n")
    own = F.filter(every, lambda x: ~F.coalesce(F.array_contains(F.col(taken), line_key(x)), F.lit(False)))
    rest = F.array_join(own, "\n")
    clean = F.col(taken).isNotNull()
    columns = [F.when(clean, rest).otherwise(F.col("text")).alias("text") if c == "text" else joined[c] for c in docs.columns]
    if removed:
        columns.append(F.when(clean, F.size(every) - F.size(own)).otherwise(0).alias(removed))
    return joined.select(*columns)
