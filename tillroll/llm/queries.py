"""Each operator applied to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import leaked_items
from tillroll.llm.divergence import source_divergence
from tillroll.llm.labelled import held_out
from tillroll.llm.language_model import score_texts
from tillroll.llm.mixing import mix_documents, token_count, topic_of
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.quality import score_quality, train_quality
from tillroll.llm.quality_rules import MEASURES, judge_quality
from tillroll.llm.repeats import without_repeats
from tillroll.llm.secret_scan import find_secrets, train_tagger
from tillroll.llm.toxicity import score_toxicity, train_toxicity
from tillroll.llm.url_filter import judge_urls
from tillroll.llm.vector_duplicates import near_duplicate_vectors

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, their digest, and all spans."""
    docs = _table(spark, folder, "documents")
    return find_secrets(docs, train_tagger(docs))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled documents of a mixture evened out over sources, languages and topics."""
    docs = _table(spark, folder, "documents").withColumn("topic", topic_of(F.col("text")))
    return mix_documents(docs, ["source", "lang", "topic"]).select(
        "doc_id", "source", "lang", "topic", token_count(F.col("text")).alias("tokens"), "probability")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = train_toxicity(docs, _table(spark, folder, "labels").where(~held_out("doc_id", 5)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give away a benchmark item, with the share of the item they hold."""
    return leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's url."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = train_quality(docs, _table(spark, folder, "labels").where(~held_out("doc_id", 5)))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when repeated passages are cut, and a digest of what is left."""
    return without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learnt from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    return score_texts(docs, "crc32(cast(doc_id AS string)) % 10 <> 0").select(
        "doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules judge."""
    judged = judge_quality(_table(spark, folder, "documents"), report=tuple(MEASURES))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), "kept", "failed")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that set each apart."""
    return source_divergence(_table(spark, folder, "documents"))
