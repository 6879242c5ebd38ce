"""Build a Merkle manifest of a corpus (Merkle, 1987): one root digest and an inclusion proof for each document.

Each language has a tree over its documents, and a top-level tree combines their subroots. Each level is built with
a self-join on computed sibling indexes, so no task needs more than a few nodes of a tree at once. Proofs are then
propagated from the root down, so partial proofs are carried by the smaller upper levels.

Digests are SHA-256 in lowercase hex, and a parent is the digest of its children's concatenated hex digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import column, fill_null
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_rank
from tallybin.sources.storage import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# During shuffles, the sibling digests on each side of a node are stored as concatenated bytes.
PROOF_PATH_TYPE = "array<struct<before: binary, after: binary>>"


def leaf_digest(*fields: Column | str) -> Column:
    """Hash the fields, serializing each as `<byte length>:<text>`, or as `-` if null."""
    texts = [column(field).cast("string") for field in fields]
    return _digest(
        *[
            fill_null(
                F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), "-"
            )
            for text in texts
        ]
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, arity: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `lang` and `leaf`, plus the columns from `with_proofs`. Texts are hashed in full."""
    return with_proofs(
        docs.select("doc_id", "lang", leaf_digest(*fields).alias("leaf")), arity
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return each distinct `doc_id` and `leaf` in `docs` with `verified`: whether a proof for that id yields `root`.

    Only the root must come from a trusted source. Modified or unlisted documents fail verification.
    """
    join_key = F.struct("doc_id").alias("key")
    leaves = docs.select(join_key, leaf_digest(*fields).alias("leaf")).distinct()
    leaf_proofs = lookup_join(leaves, manifest.select(join_key, "proof"), "key")
    is_verified = fill_null(
        F.bool_or(compute_root_from_proof("leaf", "proof") == root), False
    )
    return leaf_proofs.groupBy(F.col("key.doc_id").alias("doc_id"), "leaf").agg(
        is_verified.alias("verified")
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def with_proofs(leaves: DataFrame, arity: int = 2) -> DataFrame:
    """Add the language's `subroot`, the `root` and the `proof` to rows with `doc_id`, `lang` and `leaf`.

    Leaves are sorted by id and subroots by language in byte order, both ascending with nulls first. Ties on id are
    broken by leaf digest, and duplicate rows become separate leaves. On each level with multiple nodes, every group
    of `arity` nodes gets a parent, as does a final partial group, even of one node. A proof has one step per such
    level, from the leaf up, with the concatenated sibling digests in `before` and `after`. Empty input returns no
    rows. Other columns are preserved and shuffled with the leaves; any named like an output column is overwritten.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    # A null language maps to the empty tree id, which sorts first and cannot collide with another language.
    tree_id = fill_null(F.concat(F.lit(":"), F.col("lang").cast("string")), "").alias(
        "tree"
    )
    leaf_nodes = materialize(
        leaves.select(
            tree_id, "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("row")
        )
    )
    lower_levels, subroots = _build_levels(leaf_nodes, ["doc_id", "digest"], arity)
    upper_levels, root = _build_levels(
        subroots.selectExpr("'' AS tree", "tree AS row", "digest"), ["row"], arity
    )

    root_path = root.select(
        "tree",
        "index",
        F.col("digest").alias("root"),
        F.array().cast(PROOF_PATH_TYPE).alias("path"),
    )
    subroot_paths = _propagate_proof_paths(upper_levels, root_path, arity)
    subroot_paths = subroot_paths.selectExpr(
        "row AS tree", "0L AS index", "root", "path", "digest AS subroot"
    )
    leaf_paths = _propagate_proof_paths(lower_levels, subroot_paths, arity)
    hex_proof = F.transform(
        "path",
        lambda step: F.struct(
            [_hex(step[side]).alias(side) for side in ("before", "after")]
        ),
    )
    row = (
        F.col("row")
        .withField("subroot", F.col("subroot"))
        .withField("root", F.col("root"))
    )
    return leaf_paths.select(row.withField("proof", hex_proof).alias("row")).select(
        "row.*"
    )


def _build_levels(
    leaves: DataFrame, order_by: Sequence[str], arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build each `tree` bottom-up, returning the levels (with each node's siblings) and the roots.

    `width` is a level's node count. A tree reduced to one node carries it up unchanged until the largest is complete.
    """
    max_width = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    nodes = with_rank(leaves, ["tree"], order_by, "place").select(
        "tree",
        (F.col("place") - 1).alias("index"),
        F.col("place_total").alias("width"),
        "digest",
        "row",
    )
    nodes, levels = materialize(nodes), []
    while not levels or arity ** len(levels) < max_width:
        levels.append(materialize(_with_siblings(nodes, arity)))
        nodes = (
            levels[-1]
            .filter(F.col("index") % arity == 0)
            .select(
                "tree",
                F.expr(f"index div {arity} AS index"),
                F.expr(f"(width + {arity - 1}) div {arity} AS width"),
                F.when(F.col("width") > 1, _digest("digest", _hex("after")))
                .otherwise(F.col("digest"))
                .alias("digest"),
            )
        )
    return levels, nodes


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the `before` and `after` sibling digests, using one self-join per sibling position."""
    index = F.col("index")
    slot = F.col("index") % arity
    joined, before, after = nodes, [], []
    for shift in range(1, arity):
        sibling_col = f"sibling_{shift}"
        target_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + F.pmod(slot - shift, arity)
        )
        siblings = nodes.select(
            "tree", target_index.alias("index"), F.unhex("digest").alias(sibling_col)
        )
        joined = joined.join(siblings.hint("merge"), ["index", "tree"], "left")
        is_left_sibling = slot + shift >= arity
        before.append(fill_null(F.when(is_left_sibling, F.col(sibling_col)), b""))
        after.append(fill_null(F.when(~is_left_sibling, F.col(sibling_col)), b""))
    return joined.select(
        *nodes.columns,
        F.concat(*before).alias("before"),
        F.concat(*after).alias("after"),
    )


def _propagate_proof_paths(
    levels: Sequence[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Propagate the columns of `roots` down to each tree's leaves, prepending each level's proof step to `path`."""
    step = F.when(F.col("width") > 1, F.array(F.struct("before", "after"))).otherwise(
        F.array().cast(PROOF_PATH_TYPE)
    )
    paths = roots
    for level in reversed(levels):
        parents = paths.select(roots.columns).withColumnRenamed("index", "parent")
        children = level.withColumn("parent", F.expr(f"index div {arity}"))
        paths = children.join(parents.hint("merge"), ["parent", "tree"]).withColumn(
            "path", F.concat(step, "path")
        )
    return paths


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _hex(content: Column | str) -> Column:
    return F.lower(F.hex(content))
