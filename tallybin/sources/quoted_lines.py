"""Split large CSV files into records in parallel, allowing for line breaks inside quoted fields.

Quotes come in pairs, so a line with an odd number of quotes is a boundary (`is_edge`) that opens or closes a
multiline record. A line ends inside a field if and only if the boundary count up to and including it is odd.
Boundaries are rare and are counted per chunk, and a running total gives each chunk's initial quote state. Only
the lines of multiline records then need to be shuffled and concatenated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.functions.arrays import collect_sorted
from tallybin.functions.columns import fill_null
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_running_totals
from tallybin.sources.storage import materialize

CHUNK_KEYS = ["file", "block", "chunk"]
LINES_PER_CHUNK = 256


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per CSV `record` under `path`, without its line terminator and with an `is_header` flag."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        # IDs increase within a block. The lines are materialized so that all downstream steps see the same IDs.
        F.monotonically_increasing_id().alias("number"),
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("is_edge"),
        "value",
    )
    lines = materialize(lines).withColumn(
        "chunk", F.expr(f"number div {LINES_PER_CHUNK}")
    )
    prior_boundary_count = F.col("edges_before") + F.size(
        F.filter("edges", lambda line_id: line_id < F.col("number"))
    )
    annotated_df = lookup_join(
        lines, _find_header_and_multiline_chunks(lines), CHUNK_KEYS, identity="number"
    ).withColumns(
        {
            "edges_before": fill_null(prior_boundary_count, 0),
            "is_header": F.col("number").eqNullSafe(F.col("header")),
        }
    )
    is_multiline = F.col("is_edge") | (F.col("edges_before") % 2 == 1)
    multiline_df = (
        annotated_df.filter(is_multiline)
        .groupBy("file", F.expr("edges_before div 2"))
        .agg(
            F.array_join(
                collect_sorted("block", "number", "value")["value"], "\n"
            ).alias("value"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    # Match Spark's CSV reader: when records end in CRLF, also normalize CRLF to LF inside fields.
    normalized_value = F.when(
        F.col("value").endswith("\r"), F.regexp_replace("value", r"\r(?=\n|\z)", "")
    )
    columns = F.coalesce(normalized_value, "value").alias("record"), "is_header"
    return (
        annotated_df.filter(~is_multiline)
        .select(*columns)
        .union(multiline_df.select(*columns))
        .filter(F.col("record") != "")
    )


def _find_header_and_multiline_chunks(lines: DataFrame) -> DataFrame:
    """Return the chunks containing a `header` or part of a multiline record, with their `edges` and `edges_before`."""
    chunks_df = lines.groupBy(CHUNK_KEYS).agg(
        F.collect_list(F.when(F.col("is_edge"), F.col("number"))).alias("edges"),
        F.min("number").alias("first"),
    )
    totals_df = with_running_totals(
        chunks_df,
        ["file"],
        ["block", "chunk"],
        {"so_far": F.size("edges"), "place": F.lit(1)},
    )
    return totals_df.filter(
        "place = 1 OR size(edges) > 0 OR so_far % 2 = 1"
    ).selectExpr(
        *CHUNK_KEYS,
        "edges",
        "so_far - size(edges) AS edges_before",
        "if(place = 1, first, NULL) AS header",
    )
