"""Corpus operators applied to the landed tables of one folder.

Each job takes ``(spark, folder)``, works on the whole table and returns one
row per document, vector, pair or dialogue, as its docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.alignment import align_tokens
from keyedflow.llm.chat import rotate_speakers
from keyedflow.llm.contamination import find_leaks
from keyedflow.llm.languages import fit as fit_languages
from keyedflow.llm.languages import predict_language, training_texts
from keyedflow.llm.manifest import folded, merkle_proofs, record_digest, siblings
from keyedflow.llm.mixing import mix_documents
from keyedflow.llm.nearcopies import near_copies
from keyedflow.llm.quality import fit_rated, grade_texts
from keyedflow.llm.repeats import remove_repeats
from keyedflow.llm.sharding import shard_of, with_slots
from keyedflow.llm.tokens import count_tokens
from keyedflow.llm.urlrules import judge_urls
from keyedflow.llm.vectors import near_vectors
from keyedflow.sources.files import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of 35-word passages that occur more than once:
    doc_id, n_words, n_removed and the SHA-256 of the kept words."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their part in a mix of all sources by weights 1, 2, 3 in turn:
    doc_id, size, source_size, target, taken (all in words) and copies."""
    mix = mix_documents(read_table(spark, folder, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies")


def dialogue_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from the view of each of its speakers, with the spans to learn."""
    return rotate_speakers(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with changed numbers, names or units."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Documents on equal shards by their doc_id: doc_id, size, text_crc32, law, shard,
    slot, and grown_shard, the shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of("doc_id", [1] * shards).alias("shard"),
        shard_of("doc_id", [1] * (shards + 1)).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept,
    true for the one document of each group that stays."""
    found = near_copies(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors: vec_id, n_links, component_id and kept."""
    found = near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents graded 0 (toxic), 1 (poor) or 2 (good) after the rated ones among them:
    doc_id, expected_grade, chance of grade 2, and kept where that is even or better."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rated = read_table(spark, folder, "labels").where("quality IS NOT NULL AND toxic IS NOT NULL")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    model = fit_rated(docs.join(rated.select("doc_id", grade.alias("grade")), "doc_id"))
    graded = grade_texts(docs, model, wanted=2)
    return graded.select("doc_id", "expected_grade", "chance", (F.col("chance") >= 0.5).alias("kept"))


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Token counts of the documents: doc_id, n_bytes, n_tokens, over_limit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return count_tokens(docs).select("doc_id", size.alias("n_bytes"), "n_tokens",
                                     (F.col("n_tokens") > limit).alias("over_limit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them: doc_id, held_out,
    lang_pred and score."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(training_texts(docs.where(~held_out)))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, and whether they expose a fifth of them whose
    capitals were made small: doc_id, leaf, subroot, root, the digest of the proof, the
    root that it leads to from the text as found, and whether that is the right one."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = ("doc_id", "source", "lang", "n_chars")
    touched = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "source", record_digest(*fields, "text").alias("leaf"),
        F.when(touched, record_digest(*fields, small)).alias("found"))
    proved = merkle_proofs(leaves, "source", "doc_id")
    return (proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(), 256).alias("proof_sha256"),
                          folded(F.coalesce("found", "leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary lie over each other in
    every document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""
    return align_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "tokens.*")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take by their URL: page_id, host, path, the listed rule that decides,
    if any, and the verdict, block or allow."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "judged.*")
