"""Benchmark questions in documents, also when their numbers and names were changed.

Texts are turned into templates: numbers, names (capitalised words) and units
after numbers become typed placeholders, everything else is lower-cased and
loses its punctuation. Word windows of the benchmark's templates are looked up
in the documents' templates. Where one is found, the whole question is laid
over the document at that place. Inserted and dropped words shift the rest of a
question, so runs of its words count at neighbouring places too. It is a leak
if enough of its words agree. A value in the question stands for one value in
the document; where it is another one, the word disagrees.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .storage import read, stored

WINDOW = 8
RUN = 3
COVERAGE = 0.6
MIN_WORDS = 5
BROADCAST_WINDOWS = 1_000_000

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = ("mm cm m km in ft yd mi mile miles metres meters feet inches g kg mg lb lbs oz pounds ounces grams ml l litres "
         "liters gallons s sec seconds min minutes h hours days weeks months years dollars euros cents percent mph kph "
         "degrees").split()


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def with_templates(df: DataFrame) -> DataFrame:
    """Add `plain`, the words in lower case without punctuation, and `template`, the same words with placeholders."""
    # Every pattern starts with a test that most characters fail, before it looks back.
    mark = r"[^\p{L}\p{N}\s](?:(?<![.,])|(?!\p{N})|(?<!\p{N}[.,]))"  # dots and commas stay between digits
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), mark, ""))
    template = F.regexp_replace("_plain", r"(?=\p{Lu})(?<!\S)\p{Lu}\p{Ll}++(?!\S)", NAME)
    template = F.regexp_replace(template, r"(?=\p{N})(?<!\S)[\p{N}.,]++(?!\S)", NUMBER)
    template = F.regexp_replace(template, rf"{NUMBER}\s(?:{'|'.join(UNITS)})(?!\S)", f"{NUMBER} {UNIT}")
    return (df.withColumn("_plain", plain).withColumn("template", _words(F.lower(template)))
            .withColumn("plain", _words(F.lower("_plain"))).drop("_plain"))


def _is_slot(word: Column) -> Column:
    return word.startswith("<")  # other words have no punctuation


def _windows(length: int, window: int) -> Column:
    """Start and hash of every window of `length` words; an empty array if there are too few words.

    Slots may hold any value where at least half of `window` are other words. With fewer, the values are part of the hash.
    """
    def key(i: Column) -> Column:
        others = F.array_remove(F.slice("slots", i + 1, length), 1)
        return F.when(F.size(others) >= window / 2, F.xxhash64(F.slice("template", i + 1, length))).otherwise(
            F.xxhash64(F.slice("plain", i + 1, length)))

    starts = F.when(F.size("template") >= length, F.sequence(F.lit(0), F.size("template") - length))
    return F.coalesce(F.transform(starts, lambda i: F.struct(i.alias("start"), key(i).alias("hash"))), F.array())


def _runs(template: str) -> Column:
    """Hashes of every `RUN` consecutive words."""
    return F.transform(template, lambda _, i: F.xxhash64(F.slice(template, i + 1, RUN)))


def _computed(df: DataFrame) -> DataFrame:
    """The same rows. Later steps read the columns instead of copying their expressions, as a generator stands between."""
    return df.select(F.inline(F.array(F.struct("*"))))


def _agreement(laid: DataFrame) -> DataFrame:
    """Add `found`: for every word of the question, its slot value or null, and the document's words that agree with it.

    A word agrees in its place (shift 0), or within a run of `RUN` agreeing words at most `slack` words away.
    """
    def agrees(i: Column, shift: Column) -> Column:
        at = i + F.col("lead") + shift
        in_place = (shift == 0) & ((F.get("template", at) == F.get("item_template", i)) | (F.get("plain", at) == F.get("item_plain", i)))
        in_run = [(i >= k) & (at >= k) & (i - k <= F.size("item_plain") - RUN) & (at - k <= F.size("plain") - RUN)
                  & (F.get("runs", at - k) == F.get("item_runs", i - k)) for k in range(RUN)]
        return F.coalesce(reduce(or_, in_run, in_place), F.lit(False))

    shifts = F.sequence(-F.col("slack"), F.col("slack"))
    return laid.withColumn("found", F.transform("item_template", lambda kind, i: F.struct(
        F.when(_is_slot(kind), F.get("item_plain", i)).alias("asked"),
        F.transform(F.filter(shifts, lambda d: agrees(i, d)), lambda d: F.get("plain", i + F.col("lead") + d)).alias("said"))))


def _values(found: Column) -> Column:
    """For every slot value of the question: the value that most of its places have in the document, how many, and if it is the same."""
    def best(asked: Column) -> Column:
        places = F.filter(found, lambda p: p["asked"] == asked)
        said = F.array_distinct(F.flatten(F.transform(places, lambda p: p["said"])))
        return F.array_max(F.transform(said, lambda value: F.struct(
            F.size(F.filter(places, lambda p: F.array_contains(p["said"], value))).alias("places"),
            (value == asked).alias("same"), value.alias("value"))))

    slots = F.filter(found, lambda p: p["asked"].isNotNull() & (F.size(p["said"]) > 0))
    return F.transform(F.array_distinct(F.transform(slots, lambda p: p["asked"])), best)


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a question of the benchmark, verbatim or with other names and numbers.

    Returns doc_id, item_id, at (the word, without punctuation-only ones, where
    the question begins in the document), coverage (share of the question's
    words that agree), changed_slots (distinct values replaced by others) and
    verbatim. Every question that stands in a document whole is found, however
    short: a benchmark item of one word is found in every document with that
    word. With other names and numbers, a question is found if some `window`
    consecutive words of it (all, if it is shorter) stand in the document and at
    least half of `window` are words rather than slots. Null and empty texts
    hold nothing and leak nothing; rows without an id are left out; repeated
    rows give one result. Either table may be empty.
    """
    items = stored(with_templates(benchmark.where("item_id is not null").select("item_id", "text").distinct())
                   .where(F.size("template") > 0).select("item_id", "plain", "template"), "leak-items")
    lengths = [r.n for r in items.select(F.least(F.size("template"), F.lit(window)).alias("n")).distinct().collect()]
    if not lengths:
        lengths = [window]

    def keys_of(texts: DataFrame, name: str, sizes: Column | None = None) -> DataFrame:
        """The windows of each length; of the questions, only those of their own length or of `window` words."""
        windows = [_windows(n, window) if sizes is None else F.when(sizes == n, _windows(n, window)).otherwise(F.array())
                   for n in lengths]
        marked = _computed(texts.select(name, "plain", "template", F.transform("template", lambda w: _is_slot(w).cast("int")).alias("slots")))
        return (marked.select(name, F.explode(F.concat(*windows)).alias("w"))
                .select(name, F.col("w.start").alias("start"), F.col("w.hash").alias("hash")))

    keys = stored(keys_of(items, "item_id", F.least(F.size("template"), F.lit(window)))
                  .withColumnRenamed("start", "item_start"), "leak-windows")
    # The documents' windows stay where they are while the benchmark's fit in memory, and are shuffled beyond that.
    keys = keys.hint("broadcast" if keys.count() <= BROADCAST_WINDOWS else "merge")
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    places = stored(keys_of(with_templates(texts), "doc_id").join(keys, "hash")
                    .select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("at")).distinct(), "leak-places")

    # Of each document, only the words around the place: as many more on both sides as words of the question may be missing.
    n = F.size("item_template")
    first = F.greatest(F.col("at") - F.col("slack"), F.lit(0))
    around = [F.slice(c, first + 1, F.col("at") + n + F.col("slack") - first).alias(c) for c in ("plain", "template")]
    laid = (with_templates(texts.join(places.select("doc_id").distinct(), "doc_id", "left_semi"))
            .join(places, "doc_id")
            .join(items.select("item_id", F.col("plain").alias("item_plain"), F.col("template").alias("item_template")), "item_id")
            .withColumn("slack", F.ceil(n * (1 - coverage)).cast("int"))
            .select("doc_id", "item_id", "at", "slack", "item_plain", "item_template", (F.col("at") - first).alias("lead"), *around))
    laid = _computed(_computed(laid).withColumns({"runs": _runs("template"), "item_runs": _runs("item_template")}))
    values = _computed(_computed(_agreement(laid)).withColumn("values", _values(F.col("found"))))
    words = F.size(F.filter("found", lambda p: p["asked"].isNull() & (F.size(p["said"]) > 0)))
    agreed = words + F.aggregate("values", F.lit(0), lambda total, v: total + v["places"])
    verbatim = (F.col("lead") >= 0) & (F.slice("plain", F.greatest(F.col("lead"), F.lit(0)) + 1, n) == F.col("item_plain"))
    return (values.select("doc_id", "item_id", "at", (agreed / n).alias("coverage"), verbatim.alias("verbatim"),
                          F.size(F.filter("values", lambda v: ~v["same"])).alias("changed_slots"))
            .where(F.col("coverage") >= coverage)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(
                "verbatim", "coverage", (-F.col("changed_slots")).alias("kept"), (-F.col("at")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("at"), "best.coverage",
                    (-F.col("best.kept")).alias("changed_slots"), "best.verbatim"))


def short_items(benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The benchmark's rows with fewer than `min_words` words, null texts included: `without_leaks` does not look for them."""
    return benchmark.where(F.size(_words(F.coalesce("text", F.lit("")))) < min_words)


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents in which no benchmark question was found, with all their columns.

    Questions of fewer than `min_words` words are everyday phrases that many clean
    documents hold; `short_items` lists them. Documents without a doc_id stay,
    and so do repeated rows. Without questions, all documents stay.
    """
    questions = benchmark.where(F.size(_words(F.coalesce("text", F.lit("")))) >= min_words)
    leaked = leaks(docs, questions).select(F.col("doc_id").alias("_leaked_id")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked_id"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark questions, also with changed names and numbers."""
    return leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
