"""Select PII spans from the candidates and replace them with placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null, map_lookup
from tallybin.llm.common.rows import document_text, let
from tallybin.llm.pii.candidates import (
    candidates,
    substring_utf32,
    encode_utf32,
    prefix_scan,
)
from tallybin.llm.pii.model import PiiModel

SPAN_FIELDS = ("kind", "start", "end", "confirmed", "score")
SPANS_TYPE = (
    "array<struct<kind string, start int, end int, confirmed boolean, score double>>"
)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `spans`, the PII found in the full text, and `redacted`, the text with placeholders such as `[EMAIL]`.

    Each span has `kind`, `start` and exclusive `end` in code points, the model's `score`, and a `confirmed` flag
    for strict rule matches. Confirmed spans are always kept. Others are kept if their score meets the threshold
    and they are not contained in a longer span. Among spans with identical offsets, confirmed spans take priority,
    then higher scores, then alphabetical order of kind. Spans are sorted by `start`, and overlapping spans share
    one placeholder.

    Null and empty texts have no spans and are returned unchanged. Only the text is read, so duplicate rows get
    identical results and nulls in other columns have no effect. Other columns are preserved, and empty input
    returns no rows.
    """
    scoring_sql = f"""transform(spans, candidate -> struct(
        candidate.kind, candidate.start, candidate.end, candidate.confirmed, {model.probability}))"""
    docs_with_spans = (
        docs.withColumn("spans", let(document_text(), candidates))
        .withColumn(
            "spans",
            F.coalesce(
                F.expr(scoring_sql).cast(SPANS_TYPE), F.array().cast(SPANS_TYPE)
            ),
        )
        .withColumn("spans", _select_spans(F.col("spans"), model.thresholds))
    )
    redacted = let(
        F.col("spans"), lambda spans: F.when(F.size(spans) > 0, _redact_spans(spans))
    )
    return docs_with_spans.withColumn("redacted", F.coalesce(redacted, "text"))


def _select_spans(spans: Column, thresholds: dict[str, float]) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["confirmed"],
            -span["score"],
            span.alias("span"),
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["confirmed"] | (span["end"] > max_ends[i]),
            ),
        )

    accepted = F.filter(
        spans,
        lambda span: span["confirmed"]
        | (span["score"] >= map_lookup(span["kind"], thresholds)),
    )
    return let(
        F.sort_array(F.transform(accepted, with_sort_key))["span"], drop_nested_spans
    )


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum `end` of the first i spans."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _redact_spans(spans: Column) -> Column:
    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = substring_utf32(
                utf32,
                prev_end,
                F.coalesce(span["start"], (F.length(utf32) / 4).cast("int")),
            )
            return F.when(
                fill_null(span["start"] >= prev_end, True),
                F.concat(gap, fill_null(placeholder, "")),
            )

        # `max_ends` is one element longer than `spans`, so zip_with pads with a null span that marks the end of text.
        return F.array_join(F.zip_with(spans, max_ends, build_segment), "")

    return let(
        encode_utf32(document_text()),
        lambda utf32: replace_spans(utf32, _running_max_end(spans)),
    )
