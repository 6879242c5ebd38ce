"""Read and write findings as nested JSON Lines. Each document maps subjects of one kind to lists of entries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_FIELDS = ("line", "target", "amount", "verdict", "event_date", "decision_date")
DOCUMENT_SCHEMA = """
    kind string,
    subjects map<string, array<struct<
        line: int, target: string, amount: double, verdict: string, event_date: date,
        decision_date: date>>>"""
ENTRIES_PER_DOCUMENT = 1000


def write_findings(findings_df: DataFrame, folder: str, name: str) -> None:
    """Write findings across enough JSON documents to keep each small. A large subject may span several."""
    num_documents = max(1, math.ceil(findings_df.count() / ENTRIES_PER_DOCUMENT))
    chunk_index = F.floor(F.col("line") / ENTRIES_PER_DOCUMENT)
    (
        findings_df.groupBy(
            "kind",
            "subject",
            F.pmod(F.xxhash64("subject", chunk_index), num_documents).alias("document"),
        )
        .agg(F.sort_array(F.collect_list(F.struct(*ENTRY_FIELDS))).alias("entries"))
        .groupBy("kind", "document")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("subject", "entries"))).alias(
                "subjects"
            )
        )
        .drop("document")
        .write.json(f"{folder}/{name}", mode="overwrite")
    )


def read_findings(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the JSON documents and flatten them to one row per entry, with its kind and subject."""
    documents_df = spark.read.json(f"{folder}/{name}", DOCUMENT_SCHEMA, mode="FAILFAST")
    subjects_df = documents_df.select(
        "kind", F.explode("subjects").alias("subject", "entries")
    )
    return subjects_df.select("kind", "subject", F.inline("entries"))
