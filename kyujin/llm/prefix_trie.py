"""The prefixes that conversations share, as a trie whose unshared tails are never shuffled.

Each prefix of a conversation gets a digest of its turns. Most prefixes occur in one conversation
only, and a count-min sketch of all digests proves that for nearly all of them. From the first
such prefix on, a conversation goes on alone, so its tail is told by its length where it lies.
Only prefixes that may be shared are grouped by their digest.

Sums over subtrees need no walk through the trie. Each node is known by the smallest
conversation that passes through it, and counts once for that conversation; the sum under a node
is what its conversations count, less what the node's own one counts above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kyujin.llm.count_min import count_digests, occurs_once
from kyujin.llm.links import saved

ROOT = bytes(16)
_STEPS = 4096  # turns of a tail that are listed at once

_PREFIXES = pa.schema([("conv", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("size", pa.int64())])
_HEADS = _PREFIXES.append(pa.field("tail", pa.int64()))


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'bigint'}" for f in schema)


def _digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns (conv, key, size) in order, each conversation's prefixes from the empty one on. A null key is no turn."""
    conv, depth, node = None, 0, ROOT
    for batch in batches:
        made = []
        for c, key, size in zip(*(column.to_pylist() for column in batch.columns[:3]), strict=True):
            if c != conv:
                conv, depth, node = c, 0, ROOT
                made.append((c, 0, ROOT, None, 0))
            if key is not None:
                parent, node, depth = node, hashlib.blake2b(node + key, digest_size=16).digest(), depth + 1
                made.append((c, depth, node, parent, size))
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made, strict=True), _PREFIXES, strict=True)], schema=_PREFIXES)


def _heads(sketch: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each conversation, the prefixes before the first that is proven to be its own.

    ``tail`` is null but for the last of them, where it is how many turns follow.
    """
    last, tail = None, 0
    for batch in batches:
        made = []
        for row, own in zip(zip(*(c.to_pylist() for c in batch.columns), strict=True), occurs_once(sketch, batch.column(2)).tolist(), strict=True):
            if row[1] and (own or tail):
                tail += 1
                continue
            if last:
                made.append((*last, tail if not row[1] else None))
            last, tail = row, 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made, strict=True), _HEADS, strict=True)], schema=_HEADS)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*last, tail), _HEADS, strict=True)], schema=_HEADS)


def build_trie(turns: DataFrame, silent: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and which of them end where it is shared.

    ``turns`` has conv_id (a whole number), turn, role and text; other columns are ignored.
    Turns are ordered by ``turn``, null first, and in a fixed way where it is the same; repeated rows
    are turns of their own. A null role or text counts as empty; rows without conv_id are
    ignored. ``silent`` has the conv_id of conversations that may have no turn. Without any
    conversation, there is no node.

    Nodes are (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes).
    A node is ``depth`` turns that ``n_convs`` conversations begin with, and conv_id is the
    smallest of them: the node's last turn is that one's turn number ``depth``. ``n_leaves`` and
    ``saved_bytes`` cover the node and all below it: nodes without children, and the bytes of
    text that storing each node once saves. ``node`` is null where one conversation is alone; it
    ends at its last such node. Ends are (node, conv_id) of all that end at the other nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv"), key.alias("key"), F.octet_length(text).cast("bigint").alias("size"), "turn")
    if silent is not None:
        rows = rows.unionByName(silent.select(F.col("conv_id").cast("bigint").alias("conv")), allowMissingColumns=True)
    prefixes = saved(rows.filter(F.col("conv").isNotNull()).repartition("conv").sortWithinPartitions("conv", "turn", "key").mapInArrow(
        _digest_prefixes, _sql(_PREFIXES)))
    sketch = turns.sparkSession.sparkContext.broadcast(count_digests(prefixes.select("node"), prefixes.count()))
    heads = saved(prefixes.mapInArrow(lambda batches: _heads(sketch.value, batches), _sql(_HEADS)))

    shared = heads.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("tail") > 0).alias("tails"))
    below = shared.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("kids"))
    shared = saved(shared.join(below, F.col("node") == F.col("of"), "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", (F.coalesce("kids", F.lit(0)) + F.col("tails")).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saves")).withColumn("leaf", (F.col("n_children") == 0).cast("bigint")))

    counts = shared.select("conv_id", "leaf", "saves").unionByName(
        heads.filter("tail > 0").select(F.col("conv").alias("conv_id"), F.lit(1).alias("leaf"), F.lit(0).alias("saves")))
    counts = counts.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saves").alias("saves")).filter("leaves + saves > 0")
    under = heads.select("conv", F.col("node").alias("of")).join(counts, F.col("conv") == F.col("conv_id")).groupBy("of").agg(
        F.sum("leaves").alias("all_leaves"), F.sum("saves").alias("all_saves"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    known = shared.withColumns({c: F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("leaf", "saves")}).join(under, F.col("node") == F.col("of"), "left").select(
        "node", F.col("parent").alias("after"), "conv_id", "depth", "n_convs", "n_children", (F.coalesce("all_leaves", F.lit(0)) - F.col("leaf")).alias("n_leaves"),
        (F.coalesce("all_saves", F.lit(0)) - F.col("saves")).alias("saved_bytes"), F.lit(0).cast("bigint").alias("tail"))
    tails = heads.filter("tail > 0").select(F.col("node").alias("after"), F.col("conv").alias("conv_id"), "depth", "tail")
    names = shared.select(F.col("node").alias("of"), F.col("conv_id").alias("parent_conv_id"))
    nodes = known.unionByName(tails, allowMissingColumns=True).join(names, F.col("after") == F.col("of"), "left")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    step, one = F.col("step"), F.lit(1).cast("bigint")
    alone = nodes.filter("tail > 0").withColumn("from", F.explode(F.sequence(one, "tail", F.lit(_STEPS).cast("bigint")))).withColumn(
        "step", F.explode(F.sequence("from", F.least("tail", F.col("from") + _STEPS - 1)))).select(
        F.lit(None).cast("binary").alias("node"), "conv_id", (F.col("depth") + step).alias("depth"),
        F.when(step == 1, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), one.alias("n_convs"),
        (step < F.col("tail")).cast("bigint").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_bytes"))
    return nodes.filter("tail = 0").select("node", *columns).unionByName(alone), heads.filter("tail = 0").select("node", F.col("conv").alias("conv_id"))


def hash_lists(rows: DataFrame, key: str, number: str, piece: int = 1 << 16) -> DataFrame:
    """(key, sha256) of each key's whole numbers, ascending and joined by commas, as lower-case hex.

    Tasks join the numbers of their range into pieces of text, so the one that hashes a key's
    pieces in order reads few rows and holds one piece, however long the list is.
    """
    kind = rows.schema[key].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([held[0]], pa.int64()), pa.array([",".join(map(str, held))])], ["key", "first", "text"])

        for batch in batches:
            for k, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (k != at or len(held) == piece):
                    yield out()
                    held = []
                at = k
                held.append(n)
        if held:
            yield out()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            made = []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if state is None or k != at:
                    if state is not None:
                        made.append((at, state.hexdigest()))
                    at, state = k, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made, strict=True)], ["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([state.hexdigest()])], ["key", "sha256"])

    ordered = rows.select(F.col(key).alias("key"), F.col(number).cast("bigint").alias("number")).repartitionByRange("key", "number").sortWithinPartitions("key", "number")
    pieces = ordered.mapInArrow(join, f"key {kind}, first bigint, text string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, f"key {kind}, sha256 string")
