"""Queries that run each corpus operator with its production parameters on the tables in a data directory.

The directory holds `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality, toxic)
and `embeddings.parquet` (vec_id, embedding). Results are reports that can be compared between runs: counts, scores
and digests instead of full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null, index_of
from tallybin.llm import pii
from tallybin.llm.common.tokens import tokenizer_path
from tallybin.llm.divergence import audit_sources
from tallybin.llm.embedding_dedup import group_similar_vectors
from tallybin.llm.language_model import score_documents, train_language_model
from tallybin.llm.license_texts import TEMPLATES
from tallybin.llm.licenses import scan_licenses
from tallybin.llm.manifest import (
    LEAF_FIELDS,
    compute_root_from_proof,
    leaf_digest,
    with_proofs,
)
from tallybin.llm.mixing import cyclic_weights, mix_sources
from tallybin.llm.packing import chunk_documents, pack_pieces
from tallybin.llm.quality import score_quality, train_quality_model
from tallybin.llm.repeats import remove_repeats
from tallybin.llm.search import quantised_terms, top_k
from tallybin.llm.simhash import group_near_duplicates
from tallybin.llm.toxicity import score_toxicity, train_toxicity_model

CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5
SHINGLE_WORDS, SIMHASH_RADIUS = 3, 3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS, END_ID = 2048, 0
PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "piece_bpe_32k.model"
TAMPER_MODULUS = 7
BASE_PHRASES = ("mit license", "apache license", "general public license")

# DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, which is excluded from training. Folds are assigned by CRC32 of `doc_id`."""
    return fill_null(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 1, False
    ).alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(CLASSIFIER_FOLDS)
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes covered by duplicate 200-byte substrings in each document, and hash the remaining bytes."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_bytes = fill_null(F.octet_length("text"), 0).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        train_quality_model(docs, read_training_labels(spark, data_dir, "quality")),
        0.5,
    )
    return scored.select("doc_id", is_held_out(CLASSIFIER_FOLDS), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the toxic spans formatted as `start:end`."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs,
        train_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic")),
        0.7,
    )
    spans = _format_spans(F.col("spans"), "start", "end").alias("spans")
    return scored.select(
        "doc_id", is_held_out(CLASSIFIER_FOLDS), "score", "predicted", spans
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with a budget of 150% of the total word count, capped at two epochs.

    Weights cycle through 3, 1, 2 over the sources in alphabetical order.
    """
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    mixed = standard_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the spans confirmed by strict rules, and all spans to redact."""
    detections = pii.redact_pii(
        read_table(spark, data_dir, "documents"),
        pii.train_pii_model(pii.practice_texts(spark)),
    )
    spans_by_kind = F.transform(
        "spans",
        lambda span: F.struct(index_of(span["kind"], pii.KINDS), span.alias("span")),
    )
    detections = detections.select(
        "doc_id", F.sort_array(spans_by_kind)["span"].alias("spans")
    )
    confirmed = F.filter("spans", lambda span: span["confirmed"])

    def count_confirmed(kind: str) -> Column:
        return (
            F.size(F.filter(confirmed, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_confirmed, pii.KINDS),
        F.sha2(_format_spans(confirmed, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        quantised_terms(F.col("embedding"), 256).alias("terms"),
    )
    neighbours = top_k(
        vectors.filter(F.col("id") % 50 == 0), vectors, k=5, skip_own_id=True
    )
    return neighbours.withColumnRenamed("match_id", "vec_id")


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and under the word-count baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(
        docs.filter(~held_out), tokenizer_path(SCORING_TOKENIZER, tokenizer_dir)
    )
    train_tokens = F.lit(model.counts.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    grouped = group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return a checksum of each document chunk's token ids and the chunk's position in a 2048-token sequence."""
    chunks = chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its 200 most distinctive terms, per language."""
    return audit_sources(
        read_table(spark, data_dir, "documents"),
        min_documents=3,
        top_terms=200,
        smoothing=1,
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its inclusion proof verifies.

    To demonstrate tamper detection, one in seven documents, selected by CRC32 of `doc_id`, is verified with
    `n_chars` incremented by one. The manifest itself is built from the unmodified rows.
    """
    is_tampered = F.crc32(F.col("doc_id").cast("string")) % TAMPER_MODULUS == 0
    tampered_leaf = leaf_digest(
        *[
            F.col(name).cast("decimal(20, 0)") + 1 if name == "n_chars" else name
            for name in LEAF_FIELDS
        ]
    )
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        leaf_digest(*LEAF_FIELDS).alias("leaf"),
        F.when(is_tampered, tampered_leaf).alias("tampered"),
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    proofs = with_proofs(leaves, arity=2).select(
        *("doc_id", "leaf", "subroot", "root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof(F.coalesce("tampered", "leaf"), "proof").alias(
            "folded_root"
        ),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the MIT, Apache or GNU license, all licenses found, and the best score."""
    base_template_ids = [
        index
        for index, template in enumerate(TEMPLATES)
        if template.text in BASE_PHRASES
    ]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), TEMPLATES
    )
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("base.label", "licenses")), ",").alias(
            "labels"
        ),
        fill_null(F.array_max("matches.score"), 0.0).alias("score"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
