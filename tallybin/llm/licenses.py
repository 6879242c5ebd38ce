"""Detect license names and notices by diagonal voting (Lipman and Pearson, 1985), using only Spark SQL functions.

Word n-grams are hashed and joined to an index of template n-grams. Hits from a copied passage share a diagonal:
the position in the document minus the position in the template. Insertions and deletions shift later hits to a
nearby diagonal, so the diagonal with the most votes is merged with its neighbours. The combined span is then
scored against the template.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.llm.common.rows import join_results, document_key, document_text
from tallybin.llm.license_texts import TEMPLATES, Template
from tallybin.operators.frames import create_literal_frame
from tallybin.operators.joins import lookup_join
from tallybin.sources.storage import materialize

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[A-Za-z0-9\P{ASCII}]+"

# N-gram sizes in words, for exact-match templates (mostly short names) and fuzzy-match templates respectively.
EXACT_RUN, LOOSE_RUN = 2, 4

# Maximum distance from a match's top-voted diagonal: a fraction of the template length, capped at MAX_DRIFT words.
DRIFT_SHARE, MAX_DRIFT = 0.25, 16


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add `n_words`, the `matches` against `templates` sorted by start position, and the sorted `licenses`.

    Each match has 0-based word offsets `start` and `end` (exclusive), its `template` index, its `label` and its
    `score`: the number of words shared with the template divided by the longer of the two lengths. `is_nested`
    flags a match contained in another, such as "general public license" in "lesser general public license". For
    identical spans, the outer match is chosen by highest score, then template order. `licenses` holds the labels
    of the non-nested matches.

    Text is ASCII-lowercased and never truncated. Null text is treated as empty and has no matches. All input rows
    and columns are preserved, including duplicates and rows with null ids. Empty input returns no rows.
    """
    if not templates:
        raise ValueError("there must be at least one template")
    template_index, ngram_sizes = _build_template_index(docs.sparkSession, templates)
    tokenized = docs.select(
        document_key().alias("key"), _extract_words(document_text()).alias("words")
    )
    hits = lookup_join(
        _explode_ngrams(tokenized, F.lit(ngram_sizes)),
        template_index,
        ["hash"],
        "inner",
        identity="place",
    )
    # Compare the text to rule out hash collisions. This also restricts case folding to ASCII letters.
    votes = hits.filter(_normalize_ngram("run") == F.col("template_run"))
    spans = _flag_nested_spans(_verify_spans(_merge_diagonals(votes)))
    match = F.struct("start", "end", "template", "label", "score", "is_nested")
    matches = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    docs_with_counts = docs.withColumn(
        "n_words", F.size(_extract_words(document_text())).cast("long")
    )
    scanned = join_results(docs_with_counts, document_key(), matches).withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    outer_matches = F.filter("matches", lambda x: ~x["is_nested"])
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(outer_matches["label"]))
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _normalize_ngram(ngram_col: str) -> Column:
    return F.translate(
        F.array_join(ngram_col, " "), string.ascii_uppercase, string.ascii_lowercase
    )


def _explode_ngrams(df: DataFrame, ngram_sizes: Column) -> DataFrame:
    """Explode `words` into one row per n-gram (`run`) of each size, with its 0-based position (`place`) and `hash`.

    Each word is hashed once, and n-gram hashes are computed with a sliding window over the word hashes.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    position, length = F.col("place"), F.col("length")
    last_position = F.size("words") - length
    return (
        df.withColumn(
            "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
        )
        .withColumn("length", F.explode(ngram_sizes))
        .withColumn(
            "place",
            F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
        )
        .select(
            *passthrough_cols,
            position,
            F.slice("words", position + 1, length).alias("run"),
            F.xxhash64(F.slice("hashes", position + 1, length)).alias("hash"),
        )
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Return an index of template n-grams with their `hash` and `offset`, and the distinct n-gram sizes."""
    schema = "template int, label string, text string, min_score double"
    templates_df = create_literal_frame(spark, schema, dict(enumerate(templates)))
    n_words = F.size("words")
    is_exact = F.col("min_score") >= 1
    metadata = F.struct(
        "template",
        "label",
        "min_score",
        n_words.alias("size"),
        F.least(n_words, F.when(is_exact, EXACT_RUN).otherwise(LOOSE_RUN)).alias(
            "run_length"
        ),
        F.when(is_exact, 0).otherwise(F.floor(DRIFT_SHARE * n_words)).alias("drift"),
    )
    tokenized = templates_df.withColumn("words", _extract_words(F.col("text"))).select(
        metadata.alias("about"), "words"
    )
    ngram_sizes = sorted(tokenized.agg(F.collect_set("about.run_length")).first()[0])
    if not all(ngram_sizes):
        raise ValueError("every template must have a word")
    template_index = _explode_ngrams(tokenized, F.array("about.run_length")).select(
        "hash",
        "about",
        F.col("place").alias("offset"),
        _normalize_ngram("run").alias("template_run"),
    )
    return materialize(template_index), ngram_sizes


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Keep each diagonal whose vote count is a local maximum, and collect it with its neighbours in `diagonals`.

    Ties go to the earliest diagonal. Each has at most one vote per template word, even in long or repetitive documents.
    """
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    diagonal_votes = votes.groupBy("key", "about", diagonal).agg(
        F.collect_set("offset").alias("offsets")
    )
    candidate = F.struct(
        F.size("offsets").alias("votes"),
        (-F.col("diagonal")).alias("earliness"),
        "diagonal",
        "offsets",
    )
    drift_window = (
        Window.partitionBy("key", "about.template")
        .orderBy("diagonal")
        .rangeBetween(-MAX_DRIFT, MAX_DRIFT)
    )
    neighbours = F.filter(
        "around",
        lambda x: F.abs(x["diagonal"] - F.col("diagonal")) <= F.col("about.drift"),
    )
    merged = diagonal_votes.withColumn(
        "around", F.collect_list(candidate).over(drift_window)
    ).withColumn("diagonals", neighbours)
    return merged.filter(
        F.array_max("diagonals")["diagonal"] == F.col("diagonal")
    ).select("key", "about.*", "diagonals")


def _verify_spans(candidates: DataFrame) -> DataFrame:
    """Score spans and keep those that meet their template's `min_score`. Each template or text position counts once."""

    def covered_positions(in_text: bool) -> Column:
        def diagonal_positions(diagonal: Column) -> Column:
            starts = F.transform(
                diagonal["offsets"],
                lambda offset: offset + (diagonal["diagonal"] if in_text else 0),
            )
            return F.flatten(
                F.transform(
                    starts,
                    lambda start: F.sequence(start, start + F.col("run_length") - 1),
                )
            )

        return F.array_distinct(F.flatten(F.transform("diagonals", diagonal_positions)))

    overlap = F.least(F.size("in_text"), F.size(covered_positions(in_text=False)))
    return (
        candidates.withColumn("in_text", covered_positions(in_text=True))
        .withColumns(
            {"start": F.array_min("in_text"), "end": F.array_max("in_text") + 1}
        )
        .withColumn(
            "score", overlap / F.greatest("size", F.col("end") - F.col("start"))
        )
        .filter(F.col("score") >= F.col("min_score"))
    )


def _flag_nested_spans(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("score"), "template"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "is_nested", fill_null(max_previous_end >= F.col("end"), False)
    )
