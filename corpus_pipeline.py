"""From raw documents to a training mixture, in stages.

Each stage is a function of (spark, documents, folder of tables) and works on
all that the stage before kept. Its result is stored as Parquet and read again,
so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.mixing import mix_documents, topic_of
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.secret_scan import redact_secrets, train_tagger
from tillroll.llm.storage import shared_folder
from tillroll.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity models reject."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    clean = redact_secrets(docs, train_tagger(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    return mix_documents(docs.withColumn("topic", topic_of(F.col("text"))), ["source", "lang", "topic"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the mixture."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), shared_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
