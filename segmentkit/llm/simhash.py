"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint sums up the hashes of a text's word shingles: each bit holds the majority of the
shingles' bits. Equal fingerprints collapse first. The distinct ones are compared exactly, with
numpy's exclusive or and bit counts, in tiles: two fingerprints within the radius agree in at
least `blocks - radius` of `blocks` bit fields, so fingerprints only meet where such a choice
of fields is equal. Inside, they are ordered by their number of set bits, and stretches whose
numbers differ beyond the radius are skipped. A tile returns one link from each fingerprint to
its tile group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.common import set_aside, stored
from segmentkit.llm.components import connected_components

SEED = 42
TILE = 256
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's ``shingle``-word shingles, repeats included, as an unsigned number.

    Words are what white space leaves, with A-Z in lower case. A shorter text is one shingle; a
    null or wordless one has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[shingle - 1:] - 1).tolist() or [len(joined)]
    total = np.zeros(64, np.int64)
    for k in range(0, len(ends), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[k:k + HASHES_AT_ONCE], ends[k:k + HASHES_AT_ONCE], strict=False)], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(total * 2 > len(ends)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long, text_hash) for every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64)), batch.column(1)],
                ["doc_id", "fingerprint", "text_hash"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(hashed, f"doc_id {kind}, fingerprint long, text_hash long"))


def _tile_groups(points: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one in its group; ordered by set bits."""
    ones, group = np.bitwise_count(points).astype(np.int64), np.full(len(points), -1)
    left = np.arange(len(points))  # not reached yet
    while len(left):
        first, tile, left = left[0], left[:1], left[1:]
        group[first] = first
        waiting = []
        while len(tile):
            # only fingerprints whose number of set bits is near the tile's can be within reach
            low = np.searchsorted(ones[left], ones[tile].min() - radius, "left")
            high = np.searchsorted(ones[left], ones[tile].max() + radius, "right")
            near = left[low:high]
            close = np.zeros(len(near), bool)
            for k in range(0, len(near), 1 << 16):
                part = points[near[k:k + (1 << 16)]]
                close[k:k + (1 << 16)] = (np.bitwise_count(points[tile][:, None] ^ part) <= radius).any(axis=0)
            reached = near[close]
            group[reached] = first
            left = np.concatenate([left[:low], near[~close], left[high:]])
            waiting = np.concatenate([waiting, reached]).astype(np.int64)
            tile, waiting = waiting[:TILE], waiting[TILE:]
    return group


def _links(points: np.ndarray, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal key that are within the radius, directly or in steps."""
    order = np.lexsort([points, np.bitwise_count(points), keys])
    points, keys = points[order], keys[order]
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.append(cuts, len(keys)))
    a, b = [], []
    small = np.repeat(sizes <= 32, sizes)
    for step in range(1, 32):  # small groups all at once: each with its neighbour 1, 2, ... further on
        at = np.flatnonzero(small[:-step] & (keys[:-step] == keys[step:])) if len(keys) > step else []
        if not len(at):
            break
        at = at[np.bitwise_count(points[at] ^ points[at + step]) <= radius]
        a.append(points[at])
        b.append(points[at + step])
    for cut, size in zip(cuts[sizes > 32].tolist(), sizes[sizes > 32].tolist(), strict=True):
        mine = points[cut:cut + size]
        group = _tile_groups(mine, radius)
        linked = group != np.arange(size)
        a.append(mine[group[linked]])
        b.append(mine[linked])
    return (np.concatenate(a), np.concatenate(b)) if a else (points[:0], points[:0])


def close_pairs(points: DataFrame, radius: int, blocks: int) -> DataFrame:
    """(a, b) links that join all ``points`` (distinct fingerprints) within ``radius`` bits."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    fields = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(fields, blocks - radius)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if columns:
            found, keys = (np.concatenate(x) for x in zip(*columns, strict=True))
            a, b = _links(found.view(np.uint64), keys, radius)
            for k in range(0, len(a), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[k:k + (1 << 16)].view(np.int64)) for x in (a, b)], ["a", "b"])

    keyed = points.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "fields"))
    return (keyed.select("fingerprint", F.xxhash64("choice", "fields").alias("key"))
            .repartition("key").mapInArrow(linked, "a long, b long"))


def link_near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4,
                         blocks: int | None = None) -> DataFrame:
    """For every document its near-duplicate group.

    Returns doc_id, fingerprint (signed long), text_hash, component_id: the smallest doc_id that
    links of at most ``radius`` differing bits lead to, itself included. Null and empty texts
    share fingerprint 0 and link like any other. Null ids count only where a group has no other.
    ``blocks`` (more than ``radius``) is the number of bit fields; more fields suit larger tables.
    """
    found = stored(fingerprints(documents, shingle), "fingerprints")
    points = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_pairs(points.select("fingerprint"), radius, blocks or radius + 2))
    known = points.join(roots, points["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = known.join(least, "root").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "text_hash", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one of smallest id.

    Repeated rows (equal id and text) are reduced to one as well. Where a group has only null
    ids, or several texts under its smallest id, the text of the smallest hash stays.
    """
    links = stored(link_near_duplicates(documents, shingle, radius), "near-duplicates")
    leads = links.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # A group whose ids are all null is known by its fingerprint.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    kept = (leads.groupBy(*[g.alias(f"_g{k}") for k, g in enumerate(group)])
            .agg(F.min("text_hash").alias("_hash"), F.count(F.lit(1)).alias("_rows"))
            .select(F.col("_g0").alias("_id"), "_hash", "_rows"))
    names = documents.columns
    documents = set_aside(documents, "doc_id", "text")
    joined = documents.join(kept, documents["doc_id"].eqNullSafe(kept["_id"])
                            & (F.xxhash64(documents["text"]) == kept["_hash"]))
    out = [documents[n] for n in documents.columns]
    if kept.where("_rows > 1").isEmpty():
        return joined.select(*out).toDF(*names)
    once = joined.where("_rows > 1").dropDuplicates(["_id", "_hash"])
    return joined.where("_rows = 1").select(*out).union(once.select(*out)).toDF(*names)
