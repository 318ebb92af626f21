"""Prepare a training corpus from the landed documents, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of landed tables, and returns documents; each result is written as
Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare
from keyedflow.llm.contamination import find_leaks, words
from keyedflow.llm.languages import UNKNOWN, fit, predict_language, training_texts
from keyedflow.llm.mixing import MOST_COPIES, mix_documents
from keyedflow.llm.nearcopies import near_copies
from keyedflow.llm.sharding import shard_of
from keyedflow.session import run_folder
from keyedflow.sources.files import read_table

LEAST_FAMILIAR = 0.5
LEAST_WORDS = 5
SHARDS = 8


def _free(name: str, docs: DataFrame) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages: most of their words look like those that the
    documents with a known language hold.  Null texts, those without letters, and texts in an
    unknown language or of random letters go.  Repeated rows are judged alike."""
    model = fit(training_texts(docs))
    names = tuple(_free(name, docs) for name in ("_language", "_share", "_familiar"))
    found = predict_language(docs, model, out=names)
    return found.where((F.col(names[0]) != UNKNOWN) & (F.col(names[2]) >= LEAST_FAMILIAR)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the near copies of a document that stays: of each group the one with the
    smallest id.  Null and blank texts have no copies; rows that repeat an id stay or go together."""
    gone = near_copies(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question.  Items of fewer than ``LEAST_WORDS`` words are
    left out of the search: so little text stands in documents by chance.  Documents with a null
    or blank text stay; rows that repeat an id go together."""
    items = read_table(spark, folder, "benchmark").where(F.size(words("text")) >= LEAST_WORDS)
    leaks = find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, ``MOST_COPIES`` times at most; rows
    that repeat an id are taken alike.  A null source is a source of its own."""
    key, copies, each = (_free(name, docs) for name in ("_id", "_copies", "_copy"))
    taken = (mix_documents(docs).groupBy(F.col("id").alias(key)).agg(F.max("copies").alias(copies))
             .where(F.col(copies) > 0))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key)))
            .withColumn(each, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns))


def on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ``shard`` that each belongs to (``shard_`` if they have such a column);
    rows that repeat an id share one, as do those without an id."""
    return docs.withColumn(_free("shard", docs), shard_of("doc_id", [1] * SHARDS))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmark", without_benchmark),
    ("mixed_sources", mixed_sources),
    ("on_shards", on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; intermediate results stay in the
    session's shared checkpoint folder."""
    prepare(spark)
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
