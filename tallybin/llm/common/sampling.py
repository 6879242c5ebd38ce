"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.llm.common.rows import document_text
from tallybin.operators.frames import union_all
from tallybin.sources.storage import materialize, scratch_scope

LABELS = (0, 1)

# The sample is processed in batches of this many bytes to limit memory use during fitting.
FIT_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and bytes of text to sample for each of the two labels."""

    documents: int = 3000
    text_bytes: int = 10 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a sample of untruncated texts and their labels, in an order determined by `seed`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, or with no matching document, are ignored. Ids are
    deduplicated by taking the maximum label and text. Texts that exceed the label's remaining byte budget are skipped.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    valid_labels = labels.filter(F.col("label").cast("int").isin(*LABELS)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(F.col("label").cast("int")).alias("label"))
    with scratch_scope(docs.sparkSession):
        valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_labels = union_all(
            valid_labels.filter(F.col("label") == label)
            .orderBy(sample_key, "doc_id")
            .limit(limits.documents)
            for label in LABELS
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = materialize(
            texts.groupBy(sample_key.alias("draw"), "label").agg(
                F.max(document_text()).alias("text")
            )
        )
        remaining_bytes = dict.fromkeys(LABELS, limits.text_bytes)
        skipped_keys = []
        for key, label, size in sorted(
            texts.select("draw", "label", F.octet_length("text")).collect()
        ):
            if size > remaining_bytes[label]:
                skipped_keys.append(key)
            else:
                remaining_bytes[label] -= size
        if skipped_keys:
            texts = texts.filter(f"draw NOT IN ({', '.join(map(str, skipped_keys))})")
        sample = texts.toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
