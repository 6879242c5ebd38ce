"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage consumes the previous stage's output. All but the last preserve the input columns, regardless of their
names. Every stage processes texts without truncation, treats duplicate rows identically unless documented
otherwise, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.llm import pii, queries
from tallybin.llm.mixing import repeat_documents
from tallybin.llm.quality import score_quality, train_quality_model
from tallybin.llm.simhash import drop_near_duplicates
from tallybin.sources.storage import resolve_output_folder, scratch_scope, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null texts and texts with no words are kept."""
    model = train_quality_model(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return (
        score_quality(_wrap_document(docs), model)
        .filter(F.col("predicted") == 1)
        .select("document.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group. Texts with no words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. Null texts and texts without PII are unchanged."""
    redacted_df = pii.redact_pii(
        _wrap_document(docs), pii.train_pii_model(pii.practice_texts(spark))
    )
    document = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_length = F.when(
            F.col("redacted") != F.col("text"), F.length("redacted")
        )
        document = document.withField(
            "n_chars", F.coalesce(redacted_length, "document.n_chars")
        )
    return redacted_df.select(document.alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, matches its target weight. Copies keep their id."""
    return repeat_documents(
        queries.standard_mix(_wrap_document(docs, "source"))
    ).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. A null text contributes only its end token."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents.parquet`, storing each one's result under its name in `out_dir`."""
    folder = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs


def _wrap_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in `document`, so added columns cannot collide with it."""
    return docs.select("doc_id", "text", *columns, F.struct("*").alias("document"))
