"""The trie of conversations: which openings they share, and what sharing them saves.

Conversations that begin with the same turns share a path from the root. A
model that keeps its state for a shared opening reads it once instead of once
for each conversation; ``saved_tokens`` adds up how much text that is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.texts import map_batches, staged
from riskloom.llm.tree_contraction import subtree_totals
from riskloom.operators.clusters import with_global_index

BLOCK_TURNS = 1 << 16
PIECE_IDS = 4096
#: A node is known by its depth and two independent digests of all turns up to it.
NODE_KEY = ["depth", "key_a", "key_b"]


def _hash(seed: str, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key_a, key_b, above_a, above_b, chars, last): the opening that ends with each turn.

    ``above_`` is the key of the opening without that turn, ``last`` marks a
    conversation's last turn. Turns go by number, NULL first; those of one
    number in an order that their role and text determine. A key is the
    exclusive or of the digests of all turns so far, each taken with its
    place, so it can be added up in blocks: no task holds more than
    ``BLOCK_TURNS`` turns of a conversation at once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.select("conv_id", "turn", F.xxhash64(F.lit("a"), role, text).alias("a"),
                          F.xxhash64(F.lit("b"), text, role).alias("b"), F.length(text).cast("bigint").alias("chars"))
    ordered = with_global_index(narrow, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")])
    spans = ordered.groupBy(F.col("conv_id").alias("conv")).agg(F.min("_idx").alias("first"), F.count("*").alias("size"))
    depth = F.col("_idx") - F.col("first") + 1
    placed = (ordered.join(spans, F.col("conv_id").eqNullSafe(F.col("conv")))
              .select("conv_id", depth.alias("depth"), (depth == F.col("size")).alias("last"), "a", "b", "chars")
              .select("conv_id", "depth", "last", "chars", _hash("a", "depth", "a").alias("a"), _hash("b", "depth", "b").alias("b"),
                      F.floor(F.col("depth") / BLOCK_TURNS).alias("block")))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    within = placed.withColumns({"in_a": F.bit_xor("a").over(so_far), "in_b": F.bit_xor("b").over(so_far)})
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(F.col("conv_id").alias("of"), F.col("block").alias("at")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "of", "at", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"))
    keyed = within.join(blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    keys = {c: F.col(f"in_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    return keyed.select("conv_id", "depth", *(keys[c].alias(f"key_{c}") for c in "ab"),
                        *(keys[c].bitwiseXOR(F.col(c)).alias(f"above_{c}") for c in "ab"), "chars", "last")


def id_digests(ends: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``ends_sha256``: the SHA-256 of the conv_ids of each key, ascending, joined by commas.

    Ids are joined in pieces of neighbouring numbers first; a task then reads
    pieces in order and holds only one at a time.
    """
    pieces = ends.where("conv_id IS NOT NULL").groupBy(*key, F.expr(f"conv_id div {PIECE_IDS}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "ids")
    schema = T.StructType([*(ordered.schema[c] for c in key), T.StructField("ends_sha256", T.StringType())])
    kinds = [pa.int64()] * len(key) + [pa.string()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, rows = None, None, []
        for batch in batches:
            for *at, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if at == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now:
                    rows.append((*now, digest.hexdigest()))
                now, digest = at, hashlib.sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.names)
                rows = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*now, digest.hexdigest()), kinds)], schema.names)

    return map_batches(ordered, work, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: every distinct opening of the conversations, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id)
    may name conversations without turns, which end at the root. A node is
    named by ``conv_id``, the smallest of its members (the conversations that
    begin with it), and ``depth``, its number of turns; ``parent_conv_id``
    names its parent. ``n_convs`` counts members, ``n_children`` children and
    ``n_leaves`` the childless nodes of its subtree; ``saved_tokens`` is the
    text, in code points, that its subtree's nodes hold for all members but
    one. ``ends_sha256`` is the digest of the members that have no more turns.

    NULL roles and texts are empty, repeated rows are turns of their own, rows
    without conv_id form one conversation, which is counted and never named.
    Without any conversation there is no node.
    """
    steps = staged(prefixes(turns), "prefixes")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select("conv_id"))
    told = steps.where("depth = 1").select(F.col("conv_id").alias("told"), F.lit(False).alias("last"))
    empty = ids.distinct().join(told, F.col("conv_id").eqNullSafe(F.col("told")), "left").select(
        "conv_id", *(F.lit(0).cast("bigint").alias(c) for c in (*NODE_KEY, "above_a", "above_b", "chars")), F.coalesce("last", F.lit(True)).alias("last"))
    members = steps.select(empty.columns).unionAll(empty)
    nodes = staged(members.groupBy(*NODE_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                         F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"))
    tree = staged(nodes.join(above, ["depth", "above_a", "above_b"], "left"), "tree")
    children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = staged(tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted")
    totals = subtree_totals(counted.select("node", "parent", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                                           ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = id_digests(members.where("last"), NODE_KEY)
    return counted.join(totals, "node").join(ends, NODE_KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
