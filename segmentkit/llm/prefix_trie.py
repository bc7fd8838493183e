"""Trie of conversations that begin alike: how many share each beginning, and what sharing saves.

Conversations are dealt out in shards of neighbouring ids. A shard keeps a vertical index: for
every position and turn the bitset of the conversations that have that turn there. The trie
comes from a depth-first search: a node's conversations, intersected with the bitsets of the
turns that follow, give its children; the bits left over are conversations that end there.
Nodes of several shards that stand for the same beginning are then merged by a digest of their
turns, so that no beginning, however common, has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.common import stored

SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 50_000
OUT_ROWS = 10_000

LOCAL = ("shard long, at int, parent_at int, node binary, depth long, conv_id long, n_convs long, chars long, "
         "has_children boolean, ends array<long>")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_chars long, ends_sha256 string")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, OUT_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _shards(rows: Iterator[tuple]) -> Iterator[tuple[list[int], list[list]]]:
    """Runs of whole conversations as (ids, turns); a turn is (digest, characters)."""
    ids, turns, size = [], [], 0
    for conv_id, mine in groupby(rows, lambda row: row[0]):
        ids.append(conv_id)
        turns.append([(digest, chars) for _, digest, chars in mine if digest is not None])
        size += len(turns[-1])
        if len(ids) == SHARD_CONVERSATIONS or size >= SHARD_TURNS:
            yield ids, turns
            ids, turns, size = [], [], 0
    if ids:
        yield ids, turns


def shard_trie(ids: list[int], turns: list[list]) -> Iterator[tuple]:
    """The shard's trie in depth-first order, as rows of LOCAL. Bit i of a bitset is conversation i."""
    having, ending = defaultdict(int), defaultdict(int)
    for i, mine in enumerate(turns):
        ending[len(mine)] |= 1 << i
        for depth, (digest, _) in enumerate(mine):
            having[depth, digest] |= 1 << i
    waiting, at = [((1 << len(ids)) - 1, 0, b"", -1, 0)], 0
    while waiting:
        members, depth, node, parent_at, chars = waiting.pop()
        ended = members & ending.get(depth, 0)
        going_on = members ^ ended
        yield (ids[0], at, parent_at, node, depth, ids[(members & -members).bit_length() - 1], members.bit_count(), chars,
               going_on > 0, [ids[i] for i in _bits(ended)])
        while going_on:
            digest, size = turns[(going_on & -going_on).bit_length() - 1][depth]
            child = going_on & having[depth, digest]
            going_on ^= child
            waiting.append((child, depth + 1, hashlib.sha256(node + digest).digest()[:16], at, size))
        at += 1


def _bits(members: int) -> Iterator[int]:
    while members:
        yield (members & -members).bit_length() - 1
        members &= members - 1


def _subtree_sums(table: pa.Table) -> pa.Table:
    """Each node's share of its subtree's sums, from one shard's nodes with what all shards know of them.

    A node counts in the shard that holds its smallest member, where all its ancestors are too.
    """
    table = table.sort_by("at")
    up, own = table["parent_at"].to_numpy(), table["owned"].to_numpy().astype(np.int64)
    last = np.arange(len(up))
    for k in range(len(up) - 1, 0, -1):
        last[up[k]] = max(last[up[k]], last[k])

    def below(values: np.ndarray) -> pa.Array:
        total = np.append(0, np.cumsum(values * own))
        return pa.array(total[last + 1] - total[:-1])

    children = np.bincount(up[1:], own[1:], len(up)).astype(np.int64)
    parents = table["conv_id"].take(pa.array(np.maximum(up, 0))).to_numpy().astype(object)
    parents[(up < 0) | (own == 0)] = None
    leaves = below(1 - table["has_children"].to_numpy().astype(np.int64))
    saved = below((table["n_convs"].to_numpy() - 1) * table["chars"].to_numpy())
    kept = table.select(["node", "conv_id", "depth", "n_convs", "first_here", "ends"])
    for name, column in (("parent_conv_id", pa.array(parents, pa.int64())), ("n_children", pa.array(children)),
                         ("n_leaves", leaves), ("saved_chars", saved)):
        kept = kept.append_column(name, column)
    return kept


def _merged(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each node from its rows of all shards, which come in the order of their members."""
    for _, same in groupby(rows, lambda row: row[0]):
        parent, children, leaves, saved, digest, separator = None, 0, 0, 0, hashlib.sha256(), b""
        for _, conv_id, depth, n_convs, _, ends, mine, more, lower, sizes in same:
            parent = mine if parent is None else parent
            children, leaves, saved = children + more, leaves + lower, saved + sizes
            if ends:
                digest.update(separator + ",".join(map(str, ends)).encode())
                separator = b","
        yield conv_id, depth, parent, n_convs, children, leaves, saved, digest.hexdigest()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, from ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal numbers by a digest of role and text. A null
    role or text counts as empty, and rows without conv_id are left out. ``conversations``
    (conv_id) may name more conversations, which have no turns.

    Returns one row a node: conv_id (its smallest member), depth (number of turns; 0 for the
    root, which all begin with), parent_conv_id (the parent's conv_id), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree, itself included), saved_chars (text
    that needn't be read again: over its subtree, members but one times the characters of the
    last turn) and ends_sha256 (SHA-256 of the ids of the conversations that end there, in
    ascending order and comma-joined). Without conversations there is no node.

    A task holds the digests of one shard, whose bound a single longer conversation may exceed.
    The ids that end at one node pass through one task in a stream, as their digest needs them.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.substring(digest, 1, 16).alias("digest"),
        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        told = told.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (node for ids, mine in _shards(_rows(batches)) for node in shard_trie(ids, mine))
        yield from _batches(found, local)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_merged(_rows(batches)), nodes)

    local, nodes = (_arrow_schema(turns, kind) for kind in (LOCAL, NODES))
    found = stored(told.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
                   .select("conv_id", "digest", "chars").mapInArrow(searched, LOCAL), "shard-tries")
    known = found.groupBy("node").agg(F.min("conv_id").alias("least"), F.sum("n_convs").alias("members"),
                                      F.max("has_children").alias("has_any"))
    shared = found.join(known, "node").select(
        "shard", "at", "parent_at", "node", "depth", F.col("least").alias("conv_id"), F.col("members").alias("n_convs"), "chars",
        F.col("has_any").alias("has_children"), "ends", F.col("conv_id").alias("first_here"),
        (F.col("conv_id") == F.col("least")).alias("owned"))
    sums = shared.groupBy("shard").applyInArrow(
        _subtree_sums, "node binary, conv_id long, depth long, n_convs long, first_here long, ends array<long>, "
                       "parent_conv_id long, n_children long, n_leaves long, saved_chars long")
    return sums.repartition("node").sortWithinPartitions("node", "first_here").mapInArrow(merged, NODES)


def _arrow_schema(frame: DataFrame, kind: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(frame.sparkSession.createDataFrame([], kind).schema)
