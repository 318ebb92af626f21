r"""Benchmark questions found in documents, also with other numbers, names and units.

Texts are reduced to *templates*: each word loses case and punctuation, and
numbers, units and capitalised words become typed placeholders.  Runs of ``WINDOW`` template words, or of a whole shorter item,
are hashed at every position of the benchmark and of the documents, and
joined.  Every shared run of that length is found that way.
Each occurrence is then compared word by word, at one start or, where words were
inserted or left out, at all the starts that lie within the item's length of each other.  Within it a
placeholder's value must be replaced in the same way throughout: that tells a
question with new numbers from text of a similar shape.  A capitalised word found
only where sentences begin may be a name or not, so it may be replaced freely.
Everything is Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare, small

WINDOW = 8
LEAST_COVERAGE = 0.7

SPACE = r"[ \t-\r]+"
UNITS = ("mm cm m km inch inches feet foot yard yards mile miles mg g kg ton tons ounce ounces pound "
         "pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours "
         "day days week weeks month months year years cent cents dollar dollars euro euros percent "
         "degree degrees").split()

#: Slots and what they stand for: a number to its word's end, a unit, a capitalised word.  Each
#: pattern starts with a plain class of characters, so long texts are scanned quickly.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = SLOTS = ["0", "1", "2"]
NUMBER = r"\p{Nd}[^ \t-\r]*"
NAME = r"\p{Lu}(?<![^ \t-\r].)\p{Ll}[^ \t-\r]*"
MARKS = r"""[.,;:!?"'()\[\]{}*#%&$€£|+]+"""
#: What stands before a word that may begin a sentence: the start of a text or line, or a mark.
OPENING = r"(?:^|[\n-\r]|[^\p{L}\p{Nd} \t-\r][ \t-\r])[^\p{L}\p{Nd}]*(?=[\p{L}\p{Nd}])"
OPENED = "\u2402"


def _split(text: Column) -> Column:
    clean = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, SPACE))


def _clean(text: str | Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), MARKS, "")


def _words(clean: Column) -> Column:
    return _split(F.lower(clean))


def _template(clean: Column, in_words: Column) -> Column:
    slots = F.regexp_replace(F.regexp_replace(clean, NUMBER, NUMBER_SLOT), NAME, NAME_SLOT)
    return F.zip_with(_split(F.lower(slots)), in_words,
                      lambda t, word: F.when(word.isin(UNITS), UNIT_SLOT).otherwise(t))


def words(text: str | Column) -> Column:
    """The text's words in lower case, without punctuation; null and blank texts have none."""
    return _words(_clean(text))


def template(text: str | Column) -> Column:
    """One template word for each of :func:`words`: a placeholder (``0`` number,
    ``1`` unit, ``2`` capitalised word) or the word itself."""
    return _template(_clean(text), words(text))


def opens(text: str | Column) -> Column:
    """For each of :func:`words`, whether a sentence may begin with it."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), OPENING, f"$0{OPENED}")
    return F.transform(_split(_clean(marked)), lambda word: word.contains(OPENED))


def _read(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` with the words ``w`` and template ``t`` of ``text``, each worked out once a row."""
    return (rows.select(*keep, _clean("text").alias("clean"))
            .select(*keep, "clean", _words(F.col("clean")).alias("w"))
            .select(*keep, "w", _template(F.col("clean"), F.col("w")).alias("t")))


def _readings(options: Column) -> Column:
    """Every run of template words with one of the ``options`` at each place."""
    return F.aggregate(options, F.array(F.array()).cast("array<array<string>>"), lambda runs, choice: F.flatten(
        F.transform(runs, lambda run: F.transform(choice, lambda word: F.concat(run, F.array(word))))))


def _hash(tokens: str | Column, at: int | Column, values: str, place: Column, length: int) -> Column:
    """Hash of ``length`` template words from ``at``; placeholders alone would fit any list of numbers
    or names, so a run of nothing else is hashed by its values from ``place``."""
    run = [F.get(tokens, at + F.lit(k)) for k in range(length)]
    bare = reduce(Column.__and__, [t.isin(SLOTS) for t in run])
    return F.when(bare, F.xxhash64(*[F.get(values, place + k) for k in range(length)])).otherwise(F.xxhash64(*run))


def _places(tokens: str, length: int) -> Column:
    last = F.size(tokens) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _windows(tokens: str, values: str, length: int) -> Column:
    """(place, hash) of each run of ``length`` template words."""
    return F.transform(_places(tokens, length), lambda i: F.struct(
        i.alias("place"), _hash(tokens, i, values, i, length).alias("hash")))


def _item_windows(options: str, values: str, length: int) -> Column:
    """(place, hash) of each run of ``length`` template words, in every reading."""
    return F.flatten(F.transform(_places(options, length), lambda i: F.transform(
        _readings(F.slice(options, i + 1, length)), lambda run: F.struct(
            i.alias("place"), _hash(run, 0, values, i, length).alias("hash")))))


def _together(places: str, length: str) -> Column:
    """The starts in ``places`` (by start) that may belong to one occurrence: each group spans at
    most the item's length, so as many words as the item has may be inserted, in any number of
    places.  Groups that are part of another one, and single starts, are left out."""
    first = F.transform(places, lambda p: p["start"])

    def group(place: Column, i: Column) -> Column:
        end = place["start"] + F.col(length)
        farther = (i == 0) | F.exists(first, lambda s: (s > F.get(first, i - 1) + F.col(length)) & (s <= end))
        return F.when(farther, F.filter(places, lambda p: p["start"].between(place["start"], end)))

    return F.filter(F.transform(places, group), lambda g: F.size(g) > 1)


def _pieced(near: str, length: str) -> Column:
    """The item's words, each compared at one of the starts in ``near``: the way through them with
    the most shared words, where a change of start costs more than one word, and more the farther it goes."""
    def change(one: Column, other: Column) -> Column:
        far = F.abs(one["start"] - other["start"]).cast("double")
        return F.when(far == 0, F.lit(0.0)).otherwise(1 + far / (far + 1))

    def step(best: Column, i: Column) -> Column:
        def to(here: Column, k: Column) -> Column:
            came = F.array_max(F.transform(best, lambda b, j: F.struct(
                (b["score"] - change(F.get(near, j), here)).alias("score"), b["path"].alias("path"))))
            return F.transform(F.array(came), lambda c: F.struct(
                (c["score"] + F.get(here["words"], i)["same"].cast("double")).alias("score"),
                F.concat(c["path"], F.array(k)).alias("path")))[0]
        return F.transform(near, to).cast(ways)

    ways = "array<struct<score:double,path:array<int>>>"
    begin = F.transform(near, lambda _: F.struct(F.lit(0.0).alias("score"), F.array().alias("path"))).cast(ways)
    path = F.aggregate(F.sequence(F.lit(0), F.col(length) - 1), begin, step, lambda best: F.array_max(best)["path"])
    return F.transform(path, lambda k, i: F.get(F.get(near, k)["words"], i))


def find_leaks(docs: DataFrame, benchmark: DataFrame,
               least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Benchmark items that documents hold: (doc_id, item_id, coverage, changed_slots).

    ``coverage`` is the share of the item's template words found in place;
    ``changed_slots`` counts placeholders with another value than in the item.
    Both are those of the best occurrence in the document.  Occurrences below
    ``least_coverage``, or whose values are replaced inconsistently, do not
    count.  Null and blank texts match nothing; items under ``WINDOW``
    words match as a whole; repeated rows give one row per pair; ids may be null;
    empty tables give an empty result; other columns are ignored.
    """
    prepare(docs.sparkSession)
    items = (benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
             .select("item_id", words("item_text").alias("item_words"),
                     template("item_text").alias("item_template"), opens("item_text").alias("opens"))
             .where(F.size("item_words") > 0).checkpoint())
    # A capitalised word may stand in lower case elsewhere, and one that begins a sentence capitalised.
    options = F.transform("item_template", lambda t, i: F.when(
        (t == NAME_SLOT) | (F.get("opens", i) & ~t.isin(SLOTS)), F.array(F.lit(NAME_SLOT), F.get("item_words", i)))
        .otherwise(F.array(t)))
    # A capitalised word is surely a name if the item has it inside a sentence too.
    inside = F.filter("item_words", lambda _, i: (F.get("item_template", i) == NAME_SLOT) & ~F.get("opens", i))
    items = items.select("item_id", "item_words", "item_template", options.alias("options"), inside.alias("names"))
    run = F.least(F.size("item_words"), F.lit(WINDOW))
    lengths = sorted(r[0] for r in items.select(run).distinct().collect())
    none = F.array().cast("array<struct<place:int,hash:bigint>>")
    runs = [F.when(run == n, _item_windows("options", "item_words", n)).otherwise(none) for n in lengths]
    known = (items.select("item_id", F.explode(F.concat(none, *runs)).alias("w"))
             .select("item_id", F.col("w.place").alias("item_place"), F.col("w.hash").alias("hash"))
             .checkpoint())
    hashed = _read(docs, "doc_id").select(
        "doc_id", F.explode(F.concat(none, *[_windows("t", "w", n) for n in lengths])).alias("w"))
    shared = (hashed.select("doc_id", "w.place", "w.hash").join(small(known), "hash")
              .groupBy("doc_id", "item_id")
              .agg(F.sort_array(F.collect_set(F.col("place") - F.col("item_place"))).alias("starts"))
              .checkpoint())
    found = _read(docs.select(F.col("doc_id").alias("id"), "text")
                  .join(small(shared), F.col("id").eqNullSafe(F.col("doc_id"))), "doc_id", "item_id", "starts")
    pairs = found.join(small(items.withColumnRenamed("item_id", "item")),
                       F.col("item_id").eqNullSafe(F.col("item")))

    def compared(start: Column) -> Column:
        return F.transform("item_template", lambda token, i: F.struct(
            F.coalesce((F.get("t", start + i) == token) | (F.get("w", start + i) == F.get("item_words", i)),
                       F.lit(False)).alias("same"),
            token.isin(SLOTS).alias("slot"),
            ((token != NAME_SLOT) | F.array_contains("names", F.get("item_words", i))).alias("sure"),
            F.get("item_words", i).alias("ours"), F.get("w", start + i).alias("theirs")))

    places = pairs.select("doc_id", "item_id", F.size("item_words").alias("length"), F.transform(
        "starts", lambda s: F.struct(s.alias("start"), compared(s).alias("words"))).alias("all"))
    alone = F.transform("all", lambda one: F.array(one))
    met = (places.select("doc_id", "item_id", "length", F.explode(F.concat(alone, _together("all", "length"))).alias("near"))
           .select("doc_id", "item_id", "length", F.filter(
               F.when(F.size("near") == 1, F.col("near")[0]["words"]).otherwise(_pieced("near", "length")),
               lambda c: c["same"]).alias("met")))
    slots = F.filter("met", lambda c: c["slot"])
    sure = F.filter(slots, lambda c: c["sure"])

    def replaced(places: Column) -> Column:
        return F.array_distinct(F.transform(places, lambda c: F.struct(c["ours"], c["theirs"])))

    return (met.select("doc_id", "item_id", (F.size("met") / F.col("length")).alias("coverage"),
                       F.size(F.array_distinct(F.transform(sure, lambda c: c["ours"]))).alias("values"),
                       F.size(replaced(sure)).alias("pairs"), replaced(slots).alias("both"))
            .where((F.col("coverage") >= least_coverage) & (F.col("pairs") == F.col("values")))
            .withColumn("kept", -F.size(F.filter("both", lambda p: p["ours"] != p["theirs"])))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "kept")).alias("best"))
            .select("doc_id", "item_id", "best.coverage", (-F.col("best.kept")).alias("changed_slots")))
