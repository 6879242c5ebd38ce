"""Exact term counts per language and source: `CountVectorizer` document vectors, summed as sparse vectors.

A vocabulary is partitioned round-robin into *blocks*, which spreads the frequent terms evenly. A term is identified
by its `block` and its index in that block (`place`), and each source's counts form one sparse vector per block.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.llm.common.ragged import Ragged, to_byte_view, from_bytes
from tallybin.llm.common.rows import document_text
from tallybin.llm.common.sparse import (
    sum_by_index,
    to_list_array,
    from_list_array,
    positions_by_value,
    split_by,
)
from tallybin.llm.common.workers import map_batches, map_slices
from tallybin.operators.frames import sum_by
from tallybin.operators.joins import lookup_join
from tallybin.session import map_concurrently
from tallybin.sources import storage

GROUP_KEYS = ["lang", "source"]
TERMS_SCHEMA = "lang string, block long, place long, term string"
PARTIAL_SUMS_SCHEMA = (
    "lang string, source string, block long, places array<long>, counts array<long>"
)
SUMS_SCHEMA = f"{PARTIAL_SUMS_SCHEMA}, overall array<long>"
TOKENIZED_TEXTS_SCHEMA = (
    "lang string, source string, terms string, sighted string, gauged string"
)
SHARDED_TEXTS_SCHEMA = (
    "lang string, source string, terms string, sighted string, hand long"
)

# Lowercases A-Z and replaces every non-letter ASCII character with a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

# The largest `vocabSize` Spark ML accepts, so the vocabulary is never truncated to the most frequent terms.
NO_VOCABULARY_LIMIT = 2**31 - 1
MAX_CONCURRENT_FITS = 2

# Vocabulary size is estimated from a sample: the terms whose byte sum is a multiple of this value.
TERM_SAMPLE_MODULUS = 61

# Bytes of text per tokenization batch, bytes of `sighted` terms per fit task, and cells (terms x sources)
# per block.
CUT_AT_ONCE = 8 << 20
FITTED_PER_TASK = 16 << 20
BLOCK_CELLS = 1 << 18


@dataclass(frozen=True)
class SourceProfiles:
    """`terms` lists the vocabulary of each `lang`. `sums` holds, per source and block, the indices (`places`) of the
    terms the source uses, with their `counts` in that source and `overall` in the language.

    `groups` has one row per language and source, including those without terms, with the `total` term count and the
    language's `vocabulary` size.
    """

    groups: DataFrame
    terms: DataFrame
    sums: DataFrame

    def counts(self) -> DataFrame:
        """Return the `count` of each `term` for every `lang` and `source` that uses it."""
        entries = F.inline(F.arrays_zip("places", "counts")).alias("place", "count")
        term_counts = self.sums.select(*GROUP_KEYS, "block", entries).join(
            self.terms, ["lang", "block", "place"]
        )
        return term_counts.select(*GROUP_KEYS, "term", "count")


@dataclass(frozen=True)
class _VocabularyShard:
    """Input for one vectorizer: its `texts`, the number of `sources`, and the number of `tasks` to fit it with."""

    lang: str
    texts: DataFrame
    sources: int
    tasks: int


def profile_sources(
    docs: DataFrame,
    min_documents: int = 3,
    terms_per_fit: int = 2_000_000,
    block_cells: int = BLOCK_CELLS,
) -> SourceProfiles:
    """Count, per `lang` and `source`, the terms that occur in at least `min_documents` documents of the language.

    A term is a run of letters and non-ASCII characters, with A-Z lowercased. Texts are never truncated. A null
    text, language or source is treated as empty, and duplicate rows count as separate documents. No other
    column is read, and an empty table yields empty profiles.

    Spark ML collects and broadcasts the vocabulary, so a language with more than about `terms_per_fit` distinct terms
    is hash-sharded across several vectorizers. Neither sharding nor `block_cells` affects the counts.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    spark = docs.sparkSession
    key_columns = [fill_null(name, "").alias(name) for name in GROUP_KEYS]
    folder = storage.scratch_folder(spark)

    def write_shard_counts(indexed_shard: tuple[int, _VocabularyShard]) -> str:
        index, shard = indexed_shard
        for name, table in zip(
            ("terms", "sums"), _vectorize_shard(shard, min_documents, block_cells)
        ):
            storage.write_table(
                table.withColumn("block", F.col("block") + (index << 32)),
                f"{folder}/{index}",
                name,
            )
        return f"{folder}/{index}"

    with storage.scratch_scope(spark):
        tokenize = partial(_tokenize_texts, min_documents=min_documents)
        texts = map_slices(
            docs.select(*key_columns, document_text().alias("text")),
            "text",
            tokenize,
            TOKENIZED_TEXTS_SCHEMA,
            CUT_AT_ONCE,
        )
        paths = map_concurrently(
            spark,
            write_shard_counts,
            enumerate(_build_vocabulary_shards(texts, terms_per_fit)),
            MAX_CONCURRENT_FITS,
        )
    terms = storage.read_folders(
        spark, TERMS_SCHEMA, [f"{path}/terms" for path in paths]
    )
    sums = storage.read_folders(spark, SUMS_SCHEMA, [f"{path}/sums" for path in paths])
    vocab_sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    counts = docs.select(*key_columns, F.lit(0).alias("total")).union(
        sums.select(*GROUP_KEYS, F.explode("counts"))
    )
    groups = lookup_join(
        sum_by(counts, GROUP_KEYS, "total"), vocab_sizes, "lang"
    ).fillna(0, ["vocabulary"])
    return SourceProfiles(storage.materialize(groups), terms, sums)


def _tokenize_texts(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Tokenize each text into space-separated `terms`, a subset to fit on (`sighted`) and a sample of that (`gauged`).

    A term is listed in `sighted` only for the first `min_documents` texts that contain it, per language and batch.
    This capped document frequency reaches `min_documents` if and only if the true one does, so fitting only needs
    to read `sighted`.
    """

    def tokenize(rows: pa.RecordBatch) -> pa.RecordBatch:
        def join_terms(mask: np.ndarray) -> pa.Array:
            by_text = positions_by_value(text_indices[mask], len(rows))
            return pc.binary_join(
                to_list_array(
                    vocabulary.take(term_ids[mask][by_text.values]), by_text.bounds
                ),
                " ",
            )

        text_bytes = to_byte_view(rows["text"])
        normalized = from_bytes(
            text_bytes.values.tobytes().translate(NORMALIZATION_TABLE),
            text_bytes.bounds,
            pa.string(),
        )
        terms = pc.ascii_split_whitespace(normalized)
        encoded = terms.values.dictionary_encode()
        vocabulary = encoded.dictionary
        term_bytes = to_byte_view(encoded.dictionary)
        term_ids, text_indices = _first_occurrences(
            Ragged(encoded.indices.to_numpy(), terms.offsets.to_numpy()), min_documents
        )
        is_term = term_bytes.lengths[term_ids] > 0
        is_sampled = is_term & (
            term_bytes.sums(np.uint32)[term_ids] % TERM_SAMPLE_MODULUS == 0
        )
        columns = [
            rows["lang"],
            rows["source"],
            normalized,
            join_terms(is_term),
            join_terms(is_sampled),
        ]
        return pa.record_batch(columns, [*GROUP_KEYS, "terms", "sighted", "gauged"])

    return pa.concat_batches([tokenize(rows) for rows in split_by(batch, "lang")])


def _first_occurrences(lists: Ragged, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (value, list index) pairs as two arrays, for the first `limit` lists that contain each value."""
    pairs = lists.values.astype(np.int64) << 32 | lists.owners
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    values = pairs >> 32
    is_within_limit = np.ones(len(pairs), bool)
    is_within_limit[limit:] = values[limit:] != values[:-limit]
    return np.divmod(pairs[is_within_limit], 1 << 32)


def _shard_texts(rows: pa.RecordBatch, hands: int) -> pa.RecordBatch:
    """Split each text's `terms` and `sighted` terms into `hands` shards, with one row per non-empty shard (`hand`).

    A term's shard depends only on its hash, so texts are split within their partition, without a shuffle.
    """

    def split_by_shard(texts: pa.Array) -> Iterator[pa.Array]:
        terms = pc.ascii_split_whitespace(texts)
        encoded = terms.values.dictionary_encode()
        offsets = terms.offsets.to_numpy()
        shard_ids = (
            np.fromiter(
                map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_numpy(False)),
                np.int64,
            )
            % hands
        )
        by_shard = positions_by_value(
            shard_ids.astype(np.min_scalar_type(hands))[encoded.indices.to_numpy()],
            hands,
        )
        for shard_id in range(hands):
            yield pc.binary_join(
                to_list_array(
                    terms.values.take(by_shard[shard_id]),
                    np.searchsorted(by_shard[shard_id], offsets),
                ),
                " ",
            )

    def build_shard_batch(
        shard_id: int, terms: pa.Array, fit_terms: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            rows["lang"],
            rows["source"],
            terms,
            fit_terms,
            np.full(len(rows), shard_id),
        ]
        return pa.record_batch(
            columns, [*GROUP_KEYS, "terms", "sighted", "hand"]
        ).filter(pc.not_equal(terms, ""))

    return pa.concat_batches(
        list(
            map(
                build_shard_batch,
                range(hands),
                split_by_shard(rows["terms"]),
                split_by_shard(rows["sighted"]),
            )
        )
    )


def _build_vocabulary_shards(
    texts: DataFrame, terms_per_fit: int
) -> list[_VocabularyShard]:
    """Build one shard per vectorizer, partitioned on disk so that each fit reads only its own texts."""

    def materialize_partitioned(rows: DataFrame, partition_key: Column) -> DataFrame:
        folder = storage.scratch_folder(rows.sparkSession)
        keyed_rows = rows.withColumn("folder", partition_key)
        keyed_rows.write.parquet(folder, partitionBy="folder")
        return storage.read_folders(rows.sparkSession, keyed_rows.schema, [folder])

    def split_into_shards(lang_texts: DataFrame, hands: int) -> list[DataFrame]:
        if hands == 1:
            return [lang_texts]
        shard_batch = partial(_shard_texts, hands=hands)
        sharded = map_slices(
            lang_texts.select(*GROUP_KEYS, "terms", "sighted"),
            "terms",
            shard_batch,
            SHARDED_TEXTS_SCHEMA,
            CUT_AT_ONCE,
        )
        partitioned = materialize_partitioned(sharded, F.col("hand"))
        return [
            partitioned.filter(F.col("folder") == shard_id) for shard_id in range(hands)
        ]

    def build_language_shards(
        folder: str, lang: str, vocab_size: int, num_sources: int, fit_bytes: int
    ) -> list[_VocabularyShard]:
        num_shards = math.ceil(vocab_size / terms_per_fit)
        num_tasks = 1 + fit_bytes // (num_shards * FITTED_PER_TASK)
        return [
            _VocabularyShard(lang, rows, num_sources, num_tasks)
            for rows in split_into_shards(
                texts.filter(F.col("folder") == folder), num_shards
            )
        ]

    texts = materialize_partitioned(texts, F.sha2("lang", 256))
    sampled_terms = texts.select(
        "*",
        F.octet_length("sighted").alias("bytes"),
        F.posexplode(F.split("gauged", " ")),
    )
    lang_stats = sampled_terms.groupBy("folder", "lang").agg(
        (TERM_SAMPLE_MODULUS * F.approx_count_distinct("col")).alias("size"),
        F.approx_count_distinct("source"),
        F.sum(F.when(F.col("pos") == 0, F.col("bytes"))),
    )
    return [
        shard
        for row in sorted(lang_stats.collect(), key=lambda row: -row.size)
        for shard in build_language_shards(*row)
    ]


def _vectorize_shard(
    shard: _VocabularyShard, min_documents: int, block_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Fit a `CountVectorizer` on one shard and return its terms (`TERMS_SCHEMA`) and sums (`SUMS_SCHEMA`)."""
    spark = shard.texts.sparkSession
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=min_documents,
        vocabSize=NO_VOCABULARY_LIMIT,
    )
    fit_terms = shard.texts.filter(F.col("sighted") != "").select(
        F.split("sighted", " ").alias("terms")
    )
    model = vectorizer.fit(fit_terms.coalesce(shard.tasks))
    # Read the vocabulary from the saved model as a DataFrame to avoid copying it into Python.
    model.save(model_path := storage.scratch_folder(spark))
    vocabulary = storage.read_folders(
        spark, "vocabulary array<string>", [f"{model_path}/data"]
    )
    vocab_size = vocabulary.select(F.size("vocabulary")).first()[0]
    num_blocks = 1 + vocab_size * shard.sources // block_cells
    terms = vocabulary.select(
        F.lit(shard.lang).alias("lang"), F.posexplode("vocabulary")
    ).selectExpr(
        "lang",
        f"pos % {num_blocks}L AS block",
        f"pos div {num_blocks} AS place",
        "col AS term",
    )
    vectors = model.transform(
        shard.texts.select(*GROUP_KEYS, F.split("terms", " ").alias("terms"))
    )
    return terms, _sum_vectors(vectors, num_blocks, width=1 + vocab_size // num_blocks)


def _sum_vectors(vectors: DataFrame, num_blocks: int, width: int) -> DataFrame:
    """Sum `vector` per source as sparse integer vectors: pre-aggregate each batch, then merge per block.

    Spark ML's `Summarizer.sum` keeps a dense running mean per group and task, which is inexact and does not scale
    to a large vocabulary.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in split_by(batch, "source")):
            entries = [
                from_list_array(rows["sparse"].field(name)).values
                for name in ("indices", "values")
            ]
            indices, counts = sum_by_index(entries[0], entries[1].astype(np.int64))
            by_block = positions_by_value(indices % num_blocks, num_blocks)
            list_columns = [
                to_list_array(values[by_block.values], by_block.bounds)
                for values in (indices // num_blocks, counts)
            ]
            columns = [
                *(pa.repeat(rows[name][0], num_blocks) for name in GROUP_KEYS),
                np.arange(num_blocks),
                *list_columns,
            ]
            yield pa.record_batch(
                columns, [*GROUP_KEYS, "block", "places", "counts"]
            ).filter(by_block.lengths > 0)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(partial(np.zeros, width, np.int64))
        for batch in batches:
            lang = batch["lang"][0].as_py()
            block = batch["block"][0].as_py()
            indices = from_list_array(batch["places"])
            counts = from_list_array(batch["counts"])
            for row, source in enumerate(batch["source"].to_pylist()):
                totals[source][indices[row]] += counts[row]
        lang_counts = sum(totals.values())
        for source, source_counts in totals.items():
            nonzero = np.flatnonzero(source_counts)
            list_columns = {
                "places": [nonzero],
                "counts": [source_counts[nonzero]],
                "overall": [lang_counts[nonzero]],
            }
            yield pa.record_batch(
                {"lang": [lang], "source": [source], "block": [block], **list_columns}
            )

    partial_sums = map_batches(
        vectors.select(*GROUP_KEYS, F.unwrap_udt("vector").alias("sparse")),
        compute_partial_sums,
        PARTIAL_SUMS_SCHEMA,
    )
    return partial_sums.groupBy("lang", "block").applyInArrow(
        merge_partial_sums, SUMS_SCHEMA
    )
