"""Deduplicate the review log to its latest findings. Later rows supersede earlier ones in every field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.operators.ordering import with_rank

FIELDS = ("target", "amount", "verdict", "event_date", "decision_date")


def _get_latest_per_key(review_log: DataFrame, *keys: str) -> DataFrame:
    latest_fields = [F.max_by(field, "review_id").alias(field) for field in FIELDS]
    return review_log.groupBy(*keys).agg(
        F.max("review_id").alias("review_id"), *latest_fields
    )


def _filter_by_kind(review_log: DataFrame, kind: str) -> DataFrame:
    return review_log.filter(F.col("kind") == kind)


def get_all_findings(review_log: DataFrame) -> DataFrame:
    """Return the latest row for each kind, subject and line."""
    return _get_latest_per_key(review_log, "kind", "subject", "line")


def get_findings(
    review_log: DataFrame, kind: str, subject_col: str = "subject"
) -> DataFrame:
    """Return the latest finding of one kind per subject and line, with `subject` renamed to `subject_col`."""
    return _get_latest_per_key(
        _filter_by_kind(review_log, kind), "subject", "line"
    ).withColumnRenamed("subject", subject_col)


def get_latest_decisions(
    review_log: DataFrame, kind: str, subject_col: str = "subject"
) -> DataFrame:
    """Return the latest finding of one kind per subject, across all lines."""
    return _get_latest_per_key(
        _filter_by_kind(review_log, kind), "subject"
    ).withColumnRenamed("subject", subject_col)


def get_subjects(
    review_log: DataFrame, kind: str, subject_col: str = "item_number"
) -> DataFrame:
    """Return the subjects that have a finding of one kind. The result may contain duplicates."""
    return _filter_by_kind(review_log, kind).select(F.col("subject").alias(subject_col))


def get_target_items(
    review_log: DataFrame, kind: str, verdict: str | None = None
) -> DataFrame:
    """Return the target item numbers of findings of one kind and, optionally, one verdict. May contain duplicates."""
    findings = get_findings(review_log, kind).filter(F.isnotnull("target"))
    if verdict:
        findings = findings.filter(F.col("verdict") == verdict)
    return findings.select(F.col("target").alias("item_number"))


def with_entry_number(entries: DataFrame) -> DataFrame:
    """Add a 0-based `entry_no` to each finding, partitioned by kind and subject and ordered by line."""
    ranked = with_rank(entries, ["kind", "subject"], ["line"], "place")
    return ranked.select(
        "kind",
        "subject",
        (F.col("place") - 1).cast("int").alias("entry_no"),
        "line",
        *FIELDS
    )
