"""Personal data in texts, and the words around it that give it away.

E-mail addresses, IP addresses, payment card numbers and phone numbers are found by
pattern and checked (value ranges, Luhn digit, digit counts). Some words of the texts with such an
entity reveal it even when it is masked, say a name that only ever stands in letters with one address.
How strongly a term reveals an entity is measured over the whole corpus: the pointwise mutual
information of the two, as a share of the entity's own information content. Terms above
the threshold that share several different texts with the entity become spans too, wherever they stand.

Everything is a Spark SQL expression, join or aggregation. Positions count code points, the end
is exclusive. Null texts are empty texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.columns import text_key, unused
from barforge.session import Intermediates, materialize

#: In possessive form, so that long runs are read once. A local part starts where no address character precedes it
#: or where the last match ended; card digits start and end a whole run of digits and single separators.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without this character hold no match, which is quicker to see.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = (*PATTERNS, "term")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: A term: a word of three letters or more.
TERM = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{N}])"
SPANS = "array<struct<kind: string, value: string, start: int, end: int>>"


def located(text: Column, pattern: str | Column) -> Column:
    """All matches as array<struct<value, start, end>>, from the lengths of the matches and of what lies between them."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.zip_with(F.transform(F.split(text, pattern), F.length), F.transform(found, F.length), lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    # Each start is the last end and the gap after it.
    ends = F.aggregate(F.slice(sizes, F.lit(1), F.size(found)), F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x["gap"] + x["size"])))
    spans = F.zip_with(found, F.slice(ends, F.lit(2), F.size(found)), lambda value, end: F.struct(value.alias("value"), (end - F.length(value)).alias("start"), end.alias("end")))
    none = F.array().cast("array<struct<value: string, start: int, end: int>>")
    return F.when(F.size(found) > 0, spans).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: from the right, every second digit counts double, as the sum of its digits."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
        "card": passes_luhn(digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def entities(text: Column) -> Column:
    """Valid entities of all kinds, by kind and start: array<struct<kind, value, start, end>>."""
    text = F.coalesce(text, F.lit(""))

    def of_kind(kind: str) -> Column:
        holds = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
        spans = located(F.when(holds, text).otherwise(""), PATTERNS[kind])
        valid = F.filter(spans, lambda s: is_valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["value"].alias("value"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*map(of_kind, PATTERNS))


def replaced(text: Column, spans: Column, new: Callable[[Column], Column], rest: Callable[[Column], Column]) -> Column:
    """The text with ``new`` of each span in its place. No character of any span stays: where a span goes on
    after the end of an earlier one, ``rest`` of the number of further characters takes their place. Of equal starts the longest span comes first.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        apart = F.struct(s["end"].alias("at"), F.concat(acc["done"], between, new(s)).alias("done"))
        longer = F.struct(s["end"].alias("at"), F.concat(acc["done"], rest(s["end"] - acc["at"])).alias("done"))
        return F.when(s["start"] >= acc["at"], apart).when(s["end"] > acc["at"], longer).otherwise(acc)

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("before"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = F.aggregate(by_start, start, replace, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(text.isNotNull() & (F.size(spans) > 0), whole).otherwise(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``. Overlapping spans become one, of the first one's kind."""
    return replaced(text, spans, lambda s: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")), lambda n: F.lit(""))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces for the characters of all spans, which leaves other positions as they are."""
    return replaced(text, spans, lambda s: F.repeat(F.lit(" "), s["end"] - s["start"]), lambda n: F.repeat(F.lit(" "), n))


def words_of(text: Column, found: Column) -> Column:
    """The text's different terms outside its entities, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(blanked(text, found), F.lit(TERM), F.lit(0)), F.lower))


def with_membership(docs: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """``docs`` with ``flag``: false only where their ``key`` is not in ``keys`` (key).

    Every task gets a bitmap of hashed keys of at most 4 MB, however many keys there are. The more there are, the more rows are
    flagged beside those that are in ``keys``; a join with these few decides. Texts without the flag need not move.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(2**25))

    bucket, bits = unused(docs, "_bucket"), unused(docs, "_bits")
    bitmap = keys.select(place("key").alias("at")).groupBy(F.bitmap_bucket_number("at").alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias(bits))
    at = F.bitmap_bit_position(place(key)).cast("int")
    byte = F.conv(F.hex(F.substring(F.col(bits), F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    joined = docs.withColumn(bucket, F.bitmap_bucket_number(place(key))).join(F.broadcast(bitmap), bucket, "left")
    return joined.withColumn(flag, F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))).drop(bucket, bits)


def bit_of(value: Column) -> Column:
    """The place of a value among 2**22 bits."""
    return F.pmod(F.xxhash64(value), F.lit(2**22))


def hashed_bits(keys: DataFrame) -> Column:
    """The bits of all values of ``key`` as one array of 65536 numbers, the same for every row."""
    at = keys.select(bit_of(F.col("key")).alias("at"))
    numbers = at.groupBy(F.shiftright("at", 6).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 AS int))")).alias("bits"))
    every = keys.sparkSession.range(2**16).join(numbers, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("x"))
    return every.agg(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["bits"])).scalar()


def has_bit(bits: Column, value: Column) -> Column:
    """False only where the value is not among those that made ``bits``."""
    at = bit_of(value)
    return F.getbit(F.element_at(bits, (F.shiftright(at, 6) + 1).cast("int")), (at % 64).cast("int")) == 1


def computed(texts: DataFrame, **columns: Column | str) -> DataFrame:
    """``key`` and new columns, each computed once however often later steps use it."""
    row = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])
    return texts.select("key", F.inline(F.array(row)))


def revealing_terms(docs: DataFrame, found: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """Spans of terms that reveal an entity, in all texts that hold them: key, terms (array<struct<kind, value, start, end>>).

    ``found`` has one row per text of ``docs`` with its ``key``, ``entities`` and ``words``. A term counts
    as revealing where its mutual information with the entity reaches the share ``disclosure`` of the
    entity's information content, over at least ``support`` different texts that hold both.
    """
    with Intermediates() as stored:
        total = found.count()

        def reveals(n_both: Column) -> Column:
            information = F.log(F.lit(float(total)) * n_both / (F.col("n_term") * F.col("n_entity")))
            return information >= disclosure * F.log(F.lit(total + 1.0) / F.col("n_entity"))

        held = found.select("key", F.explode(F.array_distinct(F.transform("entities", lambda s: s["value"]))).alias("entity"))
        held = materialize(held.groupBy("key", "entity").agg(F.count("*").alias("copies")))
        often = held.groupBy("entity").agg(F.count("*").alias("n_texts"), F.sum("copies").alias("n_entity")).where(F.col("n_texts") >= support)
        held = materialize(held.join(often.drop("n_texts"), "entity"))
        most = held.agg(F.max("n_entity")).first()[0] or 1

        # A term and an entity share at most as many texts as the rarer one has. What fails even by that count is too common.
        counts = found.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= support)
        counts = counts.withColumn("n_entity", F.lit(most)).where((F.col("n_term") <= most) | reveals(F.col("n_entity"))).drop("n_entity")
        # Stored by themselves, the short keys are a small table to join with.
        holders = materialize(held.select("key").distinct())
        beside = found.join(holders, "key", "left_semi").groupBy("key").agg(F.first("words").alias("words"))
        beside = materialize(beside.select("key", F.explode("words").alias("term")).join(counts, "term"))
        pairs = held.join(beside, "key").where(reveals(F.least("n_term", "n_entity")))
        pairs = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n_texts"), F.sum("copies").alias("n_both"))
        revealing = materialize(pairs.where((F.col("n_texts") >= support) & reveals(F.col("n_both"))).select("term").distinct())
        stored.delete(beside, held, holders)

        terms = revealing.select(F.col("term").alias("key"))
        holders = with_membership(found.select("key", F.explode("words").alias("term")), "term", terms, "maybe").where("maybe")
        holders = materialize(holders.join(revealing, "term", "left_semi").select("key").distinct())
        # Texts stay where they are read: each finds the words that may be revealing, and only their places move to be checked.
        texts = with_membership(docs.select(text_key(F.col("text")).alias("key"), "text"), "key", holders, "maybe").where("maybe")
        texts = computed(texts, text="text", found=entities(F.col("text")))
        texts = computed(texts, text=blanked(F.col("text"), F.col("found"))).withColumn("bits", hashed_bits(terms))
        spelled = F.array_distinct(F.filter(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), lambda x: has_bit(F.col("bits"), F.lower(x))))
        texts = computed(texts, text="text", spelled=spelled).where(F.size("spelled") > 0)
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("spelled", "|"), F.lit(r")(?![\p{L}\p{N}])"))
        texts = computed(texts, text="text", pattern=pattern)
        spans = texts.select("key", F.inline(located(F.col("text"), F.col("pattern")))).withColumn("term", F.lower("value"))
        spans = spans.join(revealing, "term", "left_semi").groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end", "term"))).alias("terms"))
        spans = spans.select("key", F.transform("terms", lambda s: F.struct(F.lit("term").alias("kind"), s["term"].alias("value"), s["start"].alias("start"), s["end"].alias("end"))).alias("terms"))
        return stored.keep(materialize(spans))


def find(docs: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """``entities`` and ``terms`` of every row of ``docs``, beside its other columns but ``text``.

    Both are array<struct<kind, value, start, end>>, empty where nothing is found. Columns of these names are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "entities", "terms")]
    key, words = unused(docs, "_text_key"), unused(docs, "_words")
    found = docs.select(*others, "text", text_key(F.col("text")).alias(key), entities(F.col("text")).alias("entities"))
    with Intermediates() as stored:
        worded = materialize(found.withColumn(words, words_of(F.col("text"), F.col("entities"))).drop("text"))
        terms = stored.keep(revealing_terms(docs, worded.select(F.col(key).alias("key"), "entities", F.col(words).alias("words")), disclosure, support))
        # The words take most of the space and are used up.
        found = stored.keep(materialize(worded.drop(words)))
    joined = found.join(terms.withColumnRenamed("key", key), key, "left")
    none = F.array().cast(SPANS)
    return joined.select(*others, "entities", F.coalesce("terms", none).alias("terms"))


def sanitise(docs: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """``docs`` with entities and revealing terms in ``text`` replaced by their kind. Other columns and null texts stay."""
    keyed = docs.select("text").withColumns({"key": text_key(F.col("text")), "entities": entities(F.col("text"))})
    with Intermediates() as stored:
        found = materialize(keyed.withColumn("words", words_of(F.col("text"), F.col("entities"))).drop("text"))
        terms = revealing_terms(docs, found, disclosure, support)
        # Places alone, which keeps the table small that all texts are joined with.
        terms = stored.keep(materialize(terms.select("key", F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("places"))))
    # Entities are found again where they are masked, so that only the few texts with revealing terms need a join.
    key, marks, maybe = (unused(docs, name) for name in ("_text_key", "_terms", "_maybe"))
    places = terms.select(F.col("key").alias(key), F.col("places").alias(marks))
    keyed = with_membership(docs.withColumn(key, text_key(F.col("text"))), key, terms, maybe)
    found = keyed.where(maybe).join(places, key, "left")
    spans = F.transform(marks, lambda s: F.struct(F.lit("term").alias("kind"), F.lit("").alias("value"), s["start"].alias("start"), s["end"].alias("end")))
    found = found.withColumn(marks, F.concat(entities(F.col("text")), F.coalesce(spans, F.array().cast(SPANS))))
    changed = found.unionByName(keyed.where(~F.col(maybe)).withColumn(marks, entities(F.col("text"))))
    return changed.withColumn("text", masked(F.col("text"), F.col(marks))).select(*docs.columns)
