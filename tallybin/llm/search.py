"""Exact top-k inner product search with term-at-a-time scoring.

Queries are split into batches small enough to broadcast, and the corpus is scanned in place once per batch. Each task
builds an inverted index per corpus block, accumulates the query terms into dense score arrays, and keeps a running
top k. Tasks emit only those results, so shuffle size scales with the number of queries, not query-corpus pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import is_finite
from tallybin.llm.common.ragged import Ragged, lengths_to_offsets
from tallybin.llm.common.workers import map_batches
from tallybin.sources import storage

# Number of scores accumulated at once, sized to fit in the CPU cache.
SCORE_BATCH_SIZE = 2**16

# Terms that occur in at least this fraction of a block's rows have their postings expanded to a dense weight vector.
COMMON_SHARE = 0.25
TASKS_PER_CORE = 4


def quantised_terms(vector: Column, scale: float) -> Column:
    """Convert a dense vector to sparse `terms`: nonzero floor(scale * x) by index, or null if any x is not finite."""
    terms = F.transform(
        vector,
        lambda x, index: F.struct(
            index.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    return F.when(
        F.forall(vector, lambda x: is_finite(x)),
        F.filter(terms, lambda entry: entry["weight"] != 0),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 4096,
    batch_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the top `k` corpus matches for each `query_id`, with a 1-based `rank`, `match_id` and `score`.

    Both inputs have an integer `id` and `terms`, an array of structs with an integer or string `term` and a `weight`.
    Integer weights give exact scores and raise on 64-bit overflow; other weights give doubles. Ties go to the smaller
    id. Rows with no terms in common score 0 and are still ranked, so a query gets fewer than `k` matches only if the
    corpus is too small. If either input is empty, the result is empty.

    Rows with a null id, array or term, or a non-finite weight, are dropped. Other columns are ignored.
    Rows are deduplicated on id and terms; different queries with the same id share one result list.

    `batch_bytes` is the approximate size of a query batch and its results. Neither it nor `block_rows` affects the
    result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weight_types = {
        df.select(F.col("terms")[0]["weight"]).dtypes[0][1] for df in (queries, corpus)
    }
    score_type = (
        "long" if weight_types <= {"tinyint", "smallint", "int", "bigint"} else "double"
    )
    spark = corpus.sparkSession
    hits_schema = f"query_id long, match_id long, score {score_type}"
    scratch_dir = storage.scratch_folder(spark)
    paths = []
    with storage.scratch_scope(spark):
        corpus = _prepare_valid_rows(corpus, score_type).coalesce(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        for batch_id, batch in enumerate(
            _batch_queries(_prepare_valid_rows(queries, score_type), k, batch_bytes)
        ):
            broadcast_queries = spark.sparkContext.broadcast(batch)
            search = partial(
                _search_partition,
                shared=broadcast_queries,
                k=k,
                skip_own_id=skip_own_id,
                block_rows=block_rows,
            )
            storage.write_table(
                map_batches(corpus, search, hits_schema), scratch_dir, str(batch_id)
            )
            paths.append(f"{scratch_dir}/{batch_id}")
            broadcast_queries.destroy()
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    )
    hits = storage.read_folders(spark, hits_schema, paths)
    return hits.select("query_id", rank.alias("rank"), "match_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_valid_rows(df: DataFrame, weight_type: str) -> DataFrame:
    has_valid_terms = F.forall(
        "terms",
        lambda entry: entry["term"].isNotNull()
        & is_finite(entry["weight"].cast("double")),
    )
    valid_rows = df.filter(F.col("id").isNotNull() & has_valid_terms).select(
        F.col("id").cast("long"),
        F.col("terms.term").alias("terms"),
        F.col("terms.weight").cast(f"array<{weight_type}>").alias("weights"),
    )
    return storage.materialize(valid_rows.distinct())


def _batch_queries(
    queries: DataFrame, k: int, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Estimate the total size of the queries and hash-partition them into batches of about `batch_bytes`."""
    row_bytes = (
        F.octet_length(F.col("terms").cast("string")) + 8 * F.size("weights") + 24 * k
    )
    num_batches = math.ceil(
        (queries.agg(F.sum(row_bytes)).first()[0] or 0) / batch_bytes
    )
    batched = queries.withColumn(
        "batch", F.pmod(F.xxhash64(*queries.columns), max(num_batches, 1))
    )
    if num_batches > 1:
        batched = storage.write_partitioned(
            batched, storage.scratch_folder(queries.sparkSession), "rows", "batch"
        )
    for batch_id in range(num_batches):
        batch = batched.filter(F.col("batch") == batch_id).toArrow().combine_chunks()
        yield from filter(len, batch.to_batches())


def _search_partition(
    corpus: Iterable[pa.RecordBatch],
    shared: Broadcast,
    k: int,
    skip_own_id: bool,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    queries, top_hits = shared.value, []
    query_ids = queries["id"].to_numpy()
    for batch in corpus:
        for start in range(0, len(batch), block_rows):
            block = batch[start : start + block_rows].sort_by("id")
            # Over-fetch to make up for the self-matches that are dropped below.
            extra_hits = (
                np.unique(block["id"].to_numpy(), return_counts=True)[1].max()
                if skip_own_id
                else 0
            )
            query_idx, match_ids, scores = map(
                np.concatenate,
                zip(*top_hits, *_search_block(queries, block, k + extra_hits)),
            )
            order = np.lexsort((match_ids, -scores, query_idx))
            if skip_own_id:
                order = order[(match_ids != query_ids[query_idx])[order]]
            order = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < k
            ]
            top_hits = [(query_idx[order], match_ids[order], scores[order])]
    for query_idx, match_ids, scores in top_hits:
        yield pa.record_batch(
            [query_ids[query_idx], match_ids, scores], ["query_id", "match_id", "score"]
        )


def _search_block(
    queries: pa.RecordBatch, block: pa.RecordBatch, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query indices, match ids and scores of each query's top `k` rows, one chunk of queries at a time."""
    postings = Postings(block)
    ids = block["id"].to_numpy()
    terms = (
        pc.index_in(pc.list_flatten(queries["terms"]), postings.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    query_idx, query_weights = (
        pc.list_parent_indices(queries["terms"]).to_numpy(),
        pc.list_flatten(queries["weights"]).to_numpy(),
    )
    query_idx, terms, query_weights = (
        array[terms >= 0] for array in (query_idx, terms, query_weights)
    )
    for start in range(0, len(queries), step := max(1, SCORE_BATCH_SIZE // len(block))):
        chunk = slice(*np.searchsorted(query_idx, [start, start + step]))
        scores = postings.scores(
            min(step, len(queries) - start),
            query_idx[chunk] - start,
            terms[chunk],
            query_weights[chunk],
        )
        query_offsets, rows = _top_k_indices(scores, k)
        yield start + query_offsets, ids[rows], scores[query_offsets, rows].astype(
            query_weights.dtype
        )


class Postings:
    """Inverted index of a corpus block, mapping each term to the `rows` that contain it and its `weights` there."""

    def __init__(self, block: pa.RecordBatch):
        encoded = block["terms"].flatten().dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        term_counts = np.bincount(encoded.indices.to_numpy())
        self.vocabulary = encoded.dictionary
        self.size = len(block)
        self.is_common = term_counts >= COMMON_SHARE * len(block)
        self.rows = Ragged(
            pc.list_parent_indices(block["terms"]).to_numpy()[order],
            lengths_to_offsets(term_counts),
        )
        self.weights = Ragged(
            block["weights"].flatten().to_numpy()[order], self.rows.bounds
        )
        self.heaviest = np.bincount(
            self.rows.values, np.abs(self.weights.values, dtype=float)
        ).max(initial=1)
        self._spread = {}

    def scores(
        self,
        num_queries: int,
        query_idx: np.ndarray,
        terms: np.ndarray,
        query_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the query-by-row score matrix. `query_idx`, `terms` and `query_weights` are parallel (COO) arrays."""
        accumulate = partial(self._accumulated, num_queries, query_idx, terms)
        if query_weights.dtype.kind == "f":
            return accumulate(query_weights)
        score_bound = self.heaviest * np.bincount(
            query_idx, np.abs(query_weights, dtype=float)
        ).max(initial=1)
        scores = accumulate(
            query_weights.astype(np.int32 if score_bound < 2**31 else np.int64)
        )
        # Intermediate overflow is harmless as long as the final sum is in range.
        if (
            score_bound >= 2**62
            and (np.abs(accumulate(query_weights.astype(float))) >= 2**63).any()
        ):
            raise OverflowError(
                "a score does not fit in 64 bits; scale the weights down"
            )
        return scores

    def _accumulated(
        self,
        num_queries: int,
        query_idx: np.ndarray,
        terms: np.ndarray,
        query_weights: np.ndarray,
    ) -> np.ndarray:
        scores = np.zeros((num_queries, self.size), query_weights.dtype)
        is_common = self.is_common[terms]
        rows = self.rows.take(terms[~is_common])
        weights = self.weights.take(terms[~is_common])
        flat_idx = (
            np.repeat(query_idx[~is_common] * self.size, rows.lengths) + rows.values
        )
        products = np.repeat(
            query_weights[~is_common], rows.lengths
        ) * weights.values.astype(query_weights.dtype)
        np.add.at(scores.ravel(), flat_idx, products)

        common_terms, term_idx = np.unique(terms[is_common], return_inverse=True)
        weights_by_term = np.zeros(
            (len(common_terms), num_queries), query_weights.dtype
        )
        products = np.empty_like(scores)
        np.add.at(
            weights_by_term, (term_idx, query_idx[is_common]), query_weights[is_common]
        )
        for term, term_weights in zip(common_terms.tolist(), weights_by_term):
            scores += np.multiply(
                term_weights[:, None],
                self._spread_out(term, query_weights.dtype),
                out=products,
            )
        return scores

    def _spread_out(self, term: int, dtype: np.dtype) -> np.ndarray:
        if (term, dtype) not in self._spread:
            self._spread[term, dtype] = np.zeros(self.size, dtype)
            np.add.at(
                self._spread[term, dtype],
                self.rows[term],
                self.weights[term].astype(dtype),
            )
        return self._spread[term, dtype]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores by partial sort. Ties go to the lowest column."""
    k = min(k, scores.shape[1])
    rows, columns = np.divmod(
        np.flatnonzero(scores >= np.partition(scores, -k)[:, -k, None]), scores.shape[1]
    )
    order = np.lexsort((-scores[rows, columns], rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order]
