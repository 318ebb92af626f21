"""Word jobs: flat map, batch and rolling word counts, printed totals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.final import word_totals
from keyedflow.operators.rolling import rolling_count
from keyedflow.operators.transforms import document_words, words
from keyedflow.operators.udf import keyed_process, process_rows
from keyedflow.plans.sql import DOCUMENT_WORDS_SQL, LINE_WORDS_SQL, words_sql
from keyedflow.sinks.text import tuple_line, write_lines
from keyedflow.session import run_folder
from keyedflow.sources.files import read_table, spread_scan


def documents_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Batch word count over the documents: lines cut at LF, words at single spaces."""
    docs = spread_scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    return word_totals(document_words(docs))


DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt FROM ({DOCUMENT_WORDS_SQL}) GROUP BY word
"""


STATS_FRACTION = 0.02
"""Share of documents whose words are counted to find very frequent words."""


def documents_rolling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each word occurrence of the documents, in (doc_id, line_no, pos) order,
    with the running count of that exact word.

    Very frequent words are found on the words of a sample of the documents,
    so the texts are cut into words once for the count itself.
    """
    docs = spread_scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    sample = document_words(docs.sample(fraction=STATS_FRACTION, seed=17))
    return rolling_count(document_words(docs), ["word"], ["doc_id", "line_no", "pos"],
                         stats_from=sample, stats_fraction=STATS_FRACTION)


DOCUMENTS_ROLLING_WORD_COUNT_SQL = f"""
SELECT doc_id, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM ({DOCUMENT_WORDS_SQL})
"""


def line_words(spark: SparkSession, folder: str) -> DataFrame:
    """Landed word lines flat-mapped into (seq, pos, word)."""
    return words(read_table(spark, folder, "word_lines").select("seq", "value"))


LINE_WORDS_ONLY_SQL = LINE_WORDS_SQL


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch word count over every landed line, written to a table and read back."""
    totals = word_totals(line_words(spark, folder))
    out = run_folder(spark, "word_count_batch")
    totals.write.parquet(out)
    return spark.read.parquet(out)


WORD_COUNT_BATCH_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({LINE_WORDS_SQL}) GROUP BY word"


def word_count_print(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals written as text lines ``(word,cnt)``; returns the lines read back."""
    totals = word_totals(line_words(spark, folder))
    out = run_folder(spark, "word_count_print")
    write_lines(totals.select(tuple_line("word", "cnt").alias("line")), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


WORD_COUNT_PRINT_SQL = f"""
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM ({LINE_WORDS_SQL}) GROUP BY word
"""


def trending_words(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` words of each day whose share of all words rose most since the day before:
    (day, rank, word, cnt, cnt_before, rise).

    A line's day is the folder that its file landed in; a line that landed twice counts
    once.  Rises are compared as whole numbers, over the day's common denominator, so ties
    are true ones; they go by word.
    """
    path = F.split("file_name", "/", -1)
    lines = read_table(spark, folder, "word_lines").select("file_name", "line_no", "value").distinct().where(
        F.size(path) >= 3).select(F.get(path, F.size(path) - 2).alias("day"), "value")
    counts = words(lines, keep=["day"]).groupBy("word", "day").agg(F.count(F.lit(1)).alias("cnt"))

    in_order = Window.orderBy("day")                                            # one row per day
    days = counts.groupBy("day").agg(F.sum("cnt").alias("total")).select(
        "day", "total", F.lag("day").over(in_order).alias("day_before"),
        F.lag("total").over(in_order).alias("total_before"))
    of_word = Window.partitionBy("word").orderBy("day")
    last = F.lag(F.struct("day", "cnt")).over(of_word)
    compared = counts.withColumn("last", last).join(days, "day").where("day_before IS NOT NULL")
    before = F.when(F.col("last.day") == F.col("day_before"), F.col("last.cnt")).otherwise(0)

    def exact(name: str):
        return F.col(name).cast("decimal(19,0)")

    gained = exact("cnt") * exact("total_before") - exact("cnt_before") * exact("total")
    whole = F.col("total").cast("double") * F.col("total_before").cast("double")
    risen = compared.withColumn("cnt_before", before).withColumn("gained", gained).where("gained > 0")
    best = Window.partitionBy("day").orderBy(F.desc("gained"), "word")
    return risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "day", "rank", "word", "cnt", "cnt_before", (F.col("gained").cast("double") / whole).alias("rise"))


TRENDING_WORDS_SQL = f"""
WITH _l AS (SELECT DISTINCT file_name, line_no, value FROM word_lines),
_w AS (SELECT string_split(file_name, '/')[-2] AS day, unnest({words_sql('value')}) AS word
       FROM _l WHERE len(string_split(file_name, '/')) >= 3),
_c AS (SELECT day, word, count(*)::HUGEINT AS cnt FROM _w GROUP BY day, word),
_d AS (SELECT day, sum(cnt)::HUGEINT AS total, lag(day) OVER (ORDER BY day) AS day_before,
              lag(sum(cnt)::HUGEINT) OVER (ORDER BY day) AS total_before FROM _c GROUP BY day),
_r AS (SELECT _c.day, _c.word, _c.cnt, coalesce(b.cnt, 0) AS cnt_before, total, total_before,
              _c.cnt * total_before - coalesce(b.cnt, 0) * total AS gained
       FROM _c JOIN _d ON _c.day = _d.day LEFT JOIN _c b ON b.day = day_before AND b.word = _c.word
       WHERE day_before IS NOT NULL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gained DESC, word))::INTEGER AS rank, word,
       cnt::BIGINT AS cnt, cnt_before::BIGINT AS cnt_before, gained::DOUBLE / (total * total_before)::DOUBLE AS rise
FROM _r WHERE gained > 0 QUALIFY rank <= 10
"""


def word_count_rolling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling word count over the landed lines as a table: (seq, pos, word, cnt)."""
    return rolling_count(line_words(spark, folder), ["word"], ["seq", "pos"])


WORD_COUNT_ROLLING_SQL = f"""
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM ({LINE_WORDS_SQL})
"""


PROCESS_WORDS_SQL = f"SELECT seq, pos, word, 1 AS one FROM ({LINE_WORDS_SQL})"


class CountOccurrences:
    """Keyed process logic with per-word memory: emits each occurrence with
    the number of times its word has been seen so far."""

    def __call__(self, key, rows, state):
        seen = 0 if state is None else int(state[0])
        out = {c: rows[c].to_numpy() for c in ("seq", "pos", "word")}
        out["cnt"] = np.arange(seen + 1, seen + len(rows) + 1, dtype="int64")
        return pd.DataFrame(out), (seen + len(rows),)

    def merge(self, before, after):
        """Count after two consecutive stretches of a word's occurrences."""
        return (before[0] + after[0],)

    def shift(self, out, before):
        """Counts of a later stretch, given the count of the stretches before."""
        return out.assign(cnt=out["cnt"] + before[0])

    def run_batch(self, rows, run_ids, state):
        """The same count for a whole batch of key runs at once."""
        out = rows[["seq", "pos", "word"]].copy()
        cnt = out.groupby(run_ids, sort=False).cumcount().to_numpy() + 1
        if state is not None:
            cnt = cnt + np.where(run_ids == 0, int(state[0]), 0)
        out["cnt"] = cnt
        return out, (int(cnt[-1]),)


KEYED_COUNT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType()),
])


def word_count_keyed_process_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed process on a table: each word's occurrences folded in (seq, pos)
    order by :class:`CountOccurrences`."""
    return keyed_process(line_words(spark, folder), ["word"], ["seq", "pos"], CountOccurrences(),
                         KEYED_COUNT_SCHEMA)


def emit_words(line):
    """The process function: each word of a line paired with the number 1."""
    if line is None:
        return
    pieces = [""] if line == "" else (line.rstrip(" ").split(" ") if line.strip(" ") else [])
    for pos, word in enumerate(pieces):
        yield pos, word, 1


PROCESS_WORDS_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("word", T.StringType()),
    T.StructField("one", T.IntegerType()),
])


def process_words(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`emit_words` on the executors for every landed line."""
    lines = read_table(spark, folder, "word_lines").select("seq", "value")
    return process_rows(lines, emit_words, PROCESS_WORDS_SCHEMA, ["value"], keep=["seq"])
