"""Finds and masks personal data, from fixed formats and from the words that announce them.

E-mail addresses, IP addresses, card and phone numbers in their usual formats are the
seeds.  The word before an identifier, with the identifier's shape, is a pattern; patterns and
the values they announce form a graph.  In each round a pattern's confidence is the
share of its values that are known for one kind, and patterns with high confidence make
their other values known.  A known value is personal data wherever it occurs, also where no
word announces it or where digits next to it hide its format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import free_name, join_counted, settle

#: Formats by kind.  Possessive quantifiers, and starts only where a run of characters
#: starts, keep long runs linear; they find the same text as the plain patterns.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMATS)

#: A word with a digit or an @, from its first character on.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"

#: Characters before an identifier that are searched for the announcing word.
CUE_REACH = 40

#: Items whose running total is folded at a time.
CHUNK = 256

MARK, END, OTHER = "\x01", "\x02", "\x03"


@dataclass(frozen=True)
class Bootstrap:
    """A pattern is trusted with ``support`` known values of one kind, when they are at least
    ``confidence`` of all values it announces."""

    support: int = 3
    confidence: float = 0.8


def running_totals(sizes: Column) -> Column:
    """For each item of an array, the sum of the items before it."""

    def fold(values: Column, start: Column) -> Column:
        none = F.struct(start.cast("int").alias("total"), F.array().cast("array<int>").alias("before"))
        step = lambda seen, size: F.struct((seen["total"] + size).alias("total"), F.array_append(seen["before"], seen["total"]).alias("before"))
        return F.aggregate(values, none, step, lambda seen: seen["before"])

    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / CHUNK).cast("int")), lambda i: F.slice(sizes, i * CHUNK + 1, F.lit(CHUNK)))
    return F.flatten(F.zip_with(chunks, fold(F.transform(chunks, total), F.lit(0)), fold))


def matches(text: Column, pattern: str) -> Column:
    """All matches from the left: an array of ``start``, ``end`` (code points, end exclusive),
    ``value`` and ``cue``, the text just before.  ``text`` has no ``MARK`` or ``END``."""
    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{END}")), MARK)
    starts = running_totals(F.transform(parts, lambda part, i: F.length(part) - F.when(i > 0, 1).otherwise(0)))
    found = F.transform(
        F.arrays_zip(parts.alias("part"), starts.alias("start"), F.concat(F.array(F.lit("")), parts).alias("before")),
        lambda x: F.struct(
            x["start"].alias("start"),
            (x["start"] + F.length(F.substring_index(x["part"], END, 1))).alias("end"),
            F.substring_index(x["part"], END, 1).alias("value"),
            F.substring_index(F.right(x["before"], F.lit(CUE_REACH)), END, -1).alias("cue"),
        ),
    )
    return F.slice(found, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def identifiers(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``base`` (the spans in a known format) and ``others`` (words
    with a digit or an @ that overlap none of them)."""
    text = F.translate(F.coalesce("text", F.lit("")), MARK + END, OTHER + OTHER)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"))
    needs = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    has_digit = F.col("text").rlike("[0-9]")
    none = F.array().cast("array<struct<start:int,end:int,value:string,cue:string>>")
    sought = {kind: F.when(needs.get(kind, has_digit), matches(F.col("text"), pattern)).otherwise(none) for kind, pattern in FORMATS.items()}
    sought["others"] = F.when(has_digit | needs["email"], matches(F.col("text"), IDENTIFIER)).otherwise(none)
    found = rows.select("doc_id", "text_hash", *[column.alias(name) for name, column in sought.items()])

    def accepted(n: int) -> Column:
        fields = lambda x: F.struct(x["start"].alias("start"), F.lit(n).alias("kind"), x["end"].alias("end"), x["value"].alias("value"), x["cue"].alias("cue"))
        return F.transform(F.filter(KINDS[n], lambda x: valid(KINDS[n], x["value"])), fields)

    base = F.concat(*map(accepted, range(len(KINDS))))
    return found.select("doc_id", "text_hash", F.array_sort(base).alias("base"), "others")


def shape(value: Column) -> Column:
    """Runs of letters, of up to four digits and of more digits, with what separates them.  All
    values with an @ share one shape."""
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"\p{L}++", "a"), "[0-9]{5,}+", "N"), "[0-9]++", "n")
    return F.when(value.contains("@"), "@").otherwise(runs)


def occurrences(found: DataFrame) -> DataFrame:
    """One row per identifier.

    ``kind`` is null where it isn't known, and ``pattern`` where no word stands before it.  ``value`` is a hash
    that is equal for one number written with different spaces, hyphens, brackets or plus signs.
    """
    known = found.select("doc_id", "text_hash", F.explode("base").alias("x")).select("doc_id", "text_hash", "x.*")
    free = F.filter("others", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    # Punctuation around a word is no part of the identifier.
    inner = F.regexp_extract("x.value", r"(?s)^[^\p{L}\p{N}@+]*+(.*[\p{L}\p{N}@])", 1)
    start = F.col("x.start") + F.length(F.regexp_extract("x.value", r"^[^\p{L}\p{N}@+]*+", 0))
    unknown = found.select("doc_id", "text_hash", F.explode(free).alias("x")).select(
        "doc_id", "text_hash", start.alias("start"), F.lit(None).cast("int").alias("kind"), (start + F.length(inner)).alias("end"), inner.alias("value"), "x.cue"
    )
    word = F.lower(F.regexp_extract("cue", r"([\p{L}\p{N}]++)[^\p{L}\p{N}]*+$", 1))
    plain = known.union(unknown).withColumns({"cue": word, "value": F.translate(F.lower("value"), " ()+-", "")})
    pattern = F.when(F.col("cue") != "", F.xxhash64("cue", shape(F.col("value"))))
    return plain.select("doc_id", "text_hash", "start", "kind", "end", F.xxhash64("value").alias("value"), pattern.alias("pattern"))


def discover(found: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    """Spans of known values beyond those in a known format.  Rounds go on until one learns nothing."""
    all_rows = settle(occurrences(found))
    known = settle(all_rows.filter("kind IS NOT NULL").groupBy("value").agg(F.max("kind").alias("kind")))
    pairs = settle(join_counted(all_rows.filter("pattern IS NOT NULL").select("pattern", "value").distinct(), known, ["value"], "left"))
    while True:
        counts = pairs.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        sizes = counts.groupBy("pattern").agg(F.sum("n").alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("best"))
        trusted = settle(
            sizes.filter((F.col("best.n") >= bootstrap.support) & (F.col("best.n") >= bootstrap.confidence * F.col("all")) & (F.col("best.n") < F.col("all")))
            .select("pattern", F.col("best.kind").alias("new_kind"))
        )
        learned = settle(
            join_counted(pairs.filter("kind IS NULL"), trusted, ["pattern"], "inner").groupBy("value").agg(F.min("new_kind").alias("new_kind"))
        )
        if learned.isEmpty():
            break
        known = known.union(learned)
        pairs = settle(join_counted(pairs, learned, ["value"], "left").select("value", "pattern", F.coalesce("kind", "new_kind").alias("kind")))
    unknown = all_rows.filter("kind IS NULL").drop("kind")
    return join_counted(unknown, known, ["value"], "inner").select("doc_id", "text_hash", "start", "kind", "end")


def personal_spans(docs: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """The personal data in each whole text.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_hash``, ``base`` and ``spans``.  Both are arrays of
    ``start``, ``kind`` (its place in ``KINDS``) and ``end`` in code points, end exclusive, by start and
    kind; ``spans`` also has the known values found elsewhere.  A null text counts as empty.
    """
    found = settle(identifiers(docs))
    more = (
        discover(found, bootstrap).distinct()
        .groupBy(F.coalesce("doc_id", F.lit(-1)).alias("key"), "text_hash")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    )
    more = settle(more)
    base = F.transform("base", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    rows = found.select("doc_id", "text_hash", base.alias("base"), F.coalesce("doc_id", F.lit(-1)).alias("key"))
    joined = join_counted(rows, more, ["key", "text_hash"], "left", F.size("more"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return joined.select("doc_id", "text_hash", "base", spans.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data_report(docs: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """Counts per kind in a known format, a digest of those spans, and all spans as text, one
    row for each row of ``docs``."""
    count = lambda n: F.size(F.filter("base", lambda x: x["kind"] == n)).cast("long")
    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return personal_spans(docs, bootstrap).select(
        "doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, x: Column) -> Column:
        new = F.concat(seen["parts"], F.array(F.substring(text, seen["at"] + 1, x["start"] - seen["at"]), F.get(names, x["kind"])))
        return F.struct(F.greatest(seen["at"], x["end"]).alias("at"), F.when(x["start"] >= seen["at"], new).otherwise(seen["parts"]).alias("parts"))

    rest = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, step, rest)


def mask_personal_data(docs: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and columns stay."""
    key, text_hash, spans = (free_name(docs, name) for name in ("row_key", "text_hash", "personal_spans"))
    found = settle(
        personal_spans(docs, bootstrap).filter("size(spans) > 0")
        .select(F.coalesce("doc_id", F.lit(-1)).alias(key), F.col("text_hash").alias(text_hash), F.col("spans").alias(spans)).distinct()
    )
    keyed = docs.withColumns({key: F.coalesce("doc_id", F.lit(-1)), text_hash: F.xxhash64("text")})
    joined = join_counted(keyed, found, [key, text_hash], "left", F.size(spans))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col(spans)))
    return joined.withColumn("text", text).select(*docs.columns)
