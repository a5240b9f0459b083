"""From raw documents to training sequences in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept;
its result is written and read again as the next one's documents.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.llm import decontamination, near_duplicates, packing, personal_data, queries, toxicity
from fillwise.llm.common import read_documents, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).where("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced and their lengths brought up to date."""
    clean = personal_data.redact_documents(docs, *personal_data.train_redaction(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
