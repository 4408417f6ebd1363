"""Personal data in texts: fixed forms, and identifiers learned from their context.

Mail addresses, network addresses, card and phone numbers have fixed forms. They
are the seeds for the rest: the words before them are patterns, and what else
stands after the same words may be an identifier of an unknown form. Patterns and
instances make a graph. A pattern is as sure as the share of its instances that
are known, an instance as sure as its patterns together make it, and sure
instances count as known in the next round. Only patterns with several known
instances count. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

# Forms of each kind, in the order in which spans of one start are listed. Runs are taken whole
# (possessive), and a match starts where a run starts or the last match ended, so that long runs
# are read once.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LEARNED = "id"
KINDS = [*FORMS, LEARNED]

# A run without white space that holds a digit or an @.
MENTION = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"

FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


CHUNK = 400


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def walk(items: Column, step: Callable[[Column, Column], Column], kind: str, end: Callable[[Column], Column]) -> Column:
    """What ``step`` finds along an array, passed to ``end`` as the last place (at) and the array found.

    A step takes the place so far and an item, and gives the next place (at) and
    an array of what it adds (found). Spark copies what an aggregate has gathered
    at every step, so long arrays are walked in chunks.
    """
    zero = lambda at, nested: F.struct(at.alias("at"), F.array().cast(f"array<{kind}>" if nested else kind).alias("found"))

    def add(state: Column, item: Column) -> Column:
        return let(step(state["at"], item), lambda new: F.struct(new["at"].alias("at"), F.concat(state["found"], new["found"]).alias("found")))

    def add_chunk(state: Column, chunk: Column) -> Column:
        part = F.aggregate(chunk, zero(state["at"], False), add)
        return let(part, lambda new: F.struct(new["at"].alias("at"), F.array_append(state["found"], new["found"]).alias("found")))

    def chunks(every: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(CHUNK))
        return F.transform(firsts, lambda first: F.slice(every, first, F.lit(CHUNK)))

    whole = lambda s: end(F.struct(s["at"].alias("at"), F.flatten(s["found"]).alias("found")))
    return F.aggregate(let(items, chunks), zero(F.lit(0), True), add_chunk, whole)


def located(text: Column, matches: Column, form: str) -> Column:
    """Start, end, value and the text before every match of a form, in code points."""
    pieces = F.zip_with(F.split(text, form, -1), matches, lambda b, v: F.struct(b.alias("b"), v.alias("v")))

    def step(at: Column, piece: Column) -> Column:
        start = at + F.length(piece["b"])
        end = start + F.length(piece["v"])
        match = F.struct(
            start.alias("start"), end.alias("end"), piece["v"].alias("value"), F.right(piece["b"], F.lit(80)).alias("before")
        )
        none = F.struct(at.alias("at"), F.array().cast(FOUND).alias("found"))
        return F.when(piece["v"].isNull(), none).otherwise(F.struct(end.alias("at"), F.array(match).alias("found")))

    return F.when(F.size(matches) > 0, walk(pieces, step, FOUND, lambda s: s["found"])).otherwise(F.array().cast(FOUND))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a number have a right check digit."""
    reverse = F.split(F.reverse(digits(value)), "")
    doubled = F.transform(
        reverse, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(F.get(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), d.cast("int")))
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits(value)).between(12, 19) & passes_luhn(value)
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def base_spans(rows: DataFrame) -> DataFrame:
    """Adds ``base``, the sorted spans (start, kind as its place in KINDS, end) of the fixed forms in ``text``."""
    for kind, form in FORMS.items():
        rows = rows.withColumn(f"m_{kind}", F.regexp_extract_all("text", F.lit(form), F.lit(0)))

    def spans(kind: str) -> Column:
        valid = F.filter(located(F.col("text"), F.col(f"m_{kind}"), FORMS[kind]), lambda s: is_valid(kind, s["value"]))
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end")))

    return rows.withColumn("base", F.array_sort(F.concat(*map(spans, FORMS)))).drop(*[f"m_{k}" for k in FORMS])


def mentions(rows: DataFrame) -> DataFrame:
    """Adds ``mentions``: runs that may be identifiers, with the words before them and whether a base span is there.

    A name before = or : belongs to the context, in which all digits are alike;
    signs around the value do not belong to it.
    """
    rows = rows.withColumn("m", F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)))

    def trimmed(m: Column) -> Column:
        name = F.regexp_extract(m["value"], r"^(?:[^=:]*+[=:])?[\"'(<\[]*+", 0)
        value = F.regexp_replace(F.substring(m["value"], F.length(name) + 1, F.length(m["value"])), r"[^A-Za-z0-9]++$", "")
        start = m["start"] + F.length(name)
        words = F.regexp_extract(F.lower(m["before"]), r"(\S+\s+)?\S+\s*$", 0)
        return F.struct(
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            F.lower(value).alias("value"),
            F.regexp_replace(F.concat_ws(" ", F.regexp_replace(F.trim(words), r"\s+", " "), F.lower(name)), "[0-9]", "0").alias("context"),
        )

    known = lambda m: F.exists("base", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
    found = F.transform(located(F.col("text"), F.col("m"), MENTION), trimmed)
    found = F.transform(found, lambda m: F.struct(m["start"], m["end"], m["value"], m["context"], known(m).alias("known")))
    usable = lambda m: (m["known"] | (F.length(digits(m["value"])) >= 5)) & (F.length(F.trim(m["context"])) > 0)
    return rows.withColumn("mentions", F.filter(found, usable)).drop("m")


def sure_patterns(edges: DataFrame, rounds: int = 2, least: float = 0.8, support: int = 3) -> DataFrame:
    """Contexts of identifiers with their sureness, from distinct (context, value, known) edges."""
    sure = edges
    for k in range(rounds):
        patterns = (
            sure.groupBy("context")
            .agg(F.count_if("known").alias("support"), (F.count_if("known") / F.count("*")).alias("sureness"))
            .filter((F.col("support") >= support) & (F.col("sureness") >= least))
            .drop("support")
        )
        if k < rounds - 1:
            doubt = F.sum(F.log1p(-F.least("sureness", F.lit(0.99))))
            learned = edges.join(patterns, "context").groupBy("value").agg((1 - F.exp(doubt)).alias("belief")).filter(F.col("belief") >= least)
            sure = edges.join(learned, "value", "left").select("context", "value", (F.col("known") | F.col("belief").isNotNull()).alias("known"))
    return patterns


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data of every row.

    Returns key, base (spans of the fixed forms) and spans (with the learned
    ones), each an array of start, kind (place in KINDS) and end in code points,
    end exclusive, by start and kind; one row per input row. Null text counts as
    empty. Learned spans never touch those of a fixed form.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # Stored without texts: the spans and mentions of a row are few.
    folder = fresh_dir(spark, "personal-data")
    mentions(base_spans(rows)).select(F.monotonically_increasing_id().alias("row"), "key", "base", "mentions").write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    seen = stored.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    seen.groupBy("context", "value").agg(F.max("known").alias("known")).write.parquet(f"{folder}/edges")
    patterns = sure_patterns(spark.read.parquet(f"{folder}/edges"))
    learned = (
        seen.filter("not known").join(patterns, "context").groupBy("row")
        .agg(F.collect_set(F.struct("start", F.lit(KINDS.index(LEARNED)).alias("kind"), "end")).alias("more"))
    )
    both = stored.join(learned, "row", "left")
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return both.select(F.col("key").alias(key), "base", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the kind."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(at: Column, s: Column) -> Column:
        between = F.substring(text, at + 1, s["start"] - at)
        fresh = F.struct(s["end"].alias("at"), F.array(between, F.get(names, s["kind"])).alias("found"))
        within = F.struct(F.greatest(at, s["end"]).alias("at"), F.array().cast("array<string>").alias("found"))
        return F.when(s["start"] >= at, fresh).otherwise(within)

    end = lambda s: F.concat(F.array_join(s["found"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, walk(spans, step, "array<string>", end)).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null.

    Spans return to their rows by a digest of the text, so keys may be null or repeat.
    """
    marked = docs.withColumn("_mark", F.sha2(F.col(text), 256))
    found = find_personal_data(marked, "_mark", text).filter(F.size("spans") > 0)
    spans = found.groupBy(F.col("_mark").alias("_found")).agg(F.first("spans").alias("_spans"))
    both = marked.join(spans, F.col("_mark") == F.col("_found"), "left")
    masked = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(mask(F.col(text), F.col("_spans")))
    return both.select(*[masked.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def count(n: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long")

    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{kind}") for n, kind in enumerate(FORMS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
