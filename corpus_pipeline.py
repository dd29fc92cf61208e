"""From raw documents to token ids, in stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.bpe import encode_documents
from citylake.llm.decontaminate import drop_contaminated
from citylake.llm.jobs import vocabulary
from citylake.llm.pii import find_personal_data, train_pii_model
from citylake.llm.quality import keep_good, train_quality_model
from citylake.llm.simhash import near_duplicates
from citylake.llm.tables import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or the learned verdict."""
    return keep_good(docs, train_quality_model(docs, table(spark, data_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs, radius=3, shingle=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = find_personal_data(docs, train_pii_model(docs)).withColumn("text", F.col("redacted"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text (unsigned 32-bit integers), and whether decoding
    them gives the text back."""
    found = encode_documents(docs, vocabulary(spark))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "round_trip")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("token ids", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
