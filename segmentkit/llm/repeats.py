"""Repeated passages: remove what an earlier document already says, byte for byte.

A suffix array over all bytes would hold fifty bytes and more for every byte of text. Instead,
hashes are compared at anchors, places that the text around them chooses, so that equal passages
have equal anchors. Every string of the least length contains one. Anchors with equal hashes of
everything that a string through them can reach are repeats in all but the earliest document.
Where only a part on one side is equal, strings end somewhere between, and those that start there
are then compared one by one, by hash too. Nothing is sorted by its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm import bytetext
from segmentkit.llm.common import stored

LEAST = 50  # bytes of the shortest passage
GRAM = 16  # bytes that choose an anchor
REACH = LEAST - GRAM  # a string through an anchor starts up to so many bytes before it
HALF = REACH // 2  # each string reaches so many bytes beyond the gram on one side at least
PAD = REACH + LEAST
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
ENTRIES = ("ids array<long>, marks array<int>, counts array<int>, strings array<long>, lefts array<int>, "
           "rights array<int>, places array<int>")


class _Texts:
    """Texts with PAD zero bytes around each, and the eight bytes from every place as a number."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        n = len(bounds) - 1
        self.starts, self.ends = bounds[:-1] + PAD * np.arange(1, n + 1), bounds[1:] + PAD * np.arange(1, n + 1)
        padded = np.zeros(len(data) + PAD * (n + 2), np.uint8)
        padded[np.arange(len(data)) + np.repeat(PAD * np.arange(1, n + 1), np.diff(bounds))] = data
        eight = padded.astype(np.uint64)
        for shift in (1, 2, 4):
            eight[:-shift] |= eight[shift:] << np.uint64(8 * shift)
        self.eight = eight

    def hashes(self, places: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` bytes from each place; at least eight."""
        total = np.full(len(places), length, np.uint64)
        for k in [*range(0, length - 8, 8), length - 8]:
            total = (total ^ self.eight[places + k]) * _A
            total ^= total >> np.uint64(32)
        return bytetext.mixed(total)

    def inside(self, before_end: int) -> np.ndarray:
        """For every place whether a text holds it and at least ``before_end`` bytes from it."""
        change = np.zeros(len(self.eight) + 1, np.int32)
        fits = self.ends - self.starts >= before_end
        change[self.starts[fits]] += 1
        change[self.ends[fits] - before_end + 1] -= 1
        return np.cumsum(change[:-1]) > 0

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places whose gram has the least hash in some string of LEAST bytes, and those hashes."""
        e = self.eight
        gram = np.full(len(e), np.iinfo(np.uint32).max, np.uint32)
        mixed = (e[:8 - GRAM] * _A) ^ (e[GRAM - 8:] * _B)
        gram[:8 - GRAM] = ((mixed ^ (mixed >> np.uint64(29))) * _B) >> np.uint64(32)
        fits = self.inside(GRAM)
        gram[~fits] = np.iinfo(np.uint32).max
        least = _slide(gram, REACH + 1, np.minimum)
        least[~self.inside(LEAST)] = 0
        most = _slide(least[::-1], REACH + 1, np.maximum)[::-1]
        places = np.flatnonzero(fits & (most == gram))
        return places, gram[places]


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each place and the ``width - 1`` that follow it."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        out[:-step] = pick(out[:-step], out[step:])
        have += step
    return out


def _sent(rows: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket with the strings of a batch.

    ``found`` holds arrays of text, bucket key, string hash, hashes of its left and right part
    (0 if they don't matter) and place. A string that the batch has in several documents goes on
    with the earliest alone. The others are known repeats, sent on with hash 0, so that a string
    common to very many documents meets once for each batch and not once for each document.
    """
    text, bucket, strings, *parts, places = (np.concatenate(x) for x in zip(*found, strict=True))
    ids, marks = rows.column(0).to_numpy(), rows.column(1).to_numpy()
    bucket = bucket % np.uint32(buckets)
    known = ids[text] > _least(strings, ids[text])
    strings, *parts = (np.where(known, 0, x).astype(x.dtype) for x in (strings, *parts))
    order = np.lexsort([text, bucket])
    bucket, text = bucket[order].astype(np.int64), text[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1])))
    counts = np.diff(np.append(first, len(text)))
    numbers = np.unique(bucket)
    by_text, by_place = (pa.array(np.append(np.searchsorted(x, numbers), len(x)), pa.int32())
                         for x in (bucket[first], bucket))
    lists = [pa.ListArray.from_arrays(by_text, pa.array(x)) for x in
             (ids[text[first]], marks[text[first]], counts.astype(np.int32))]
    lists += [pa.ListArray.from_arrays(by_place, pa.array(x[order])) for x in
              (strings, *parts, places.astype(np.int32))]
    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *lists], [
        "bucket", "ids", "marks", "counts", "strings", "lefts", "rights", "places"])


def _least(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each entry the least id among the entries of the same key."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    out = np.empty(len(keys), ids.dtype)
    out[order] = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(keys))))
    return out


def _compared(sent: DataFrame) -> DataFrame:
    """(doc_id, mark, known, lefts, rights) with the places that other documents concern.

    ``known`` are places whose strings an earlier document has. At the others, ``lefts`` and
    ``rights`` are those whose left or right part also stands in another document and goes on
    differently there.
    """
    kinds = ("known", "lefts", "rights")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        rows = pa.Table.from_batches(batches)
        flat = {n: pa.chunked_array([c.flatten() for c in rows[n].chunks]).to_numpy() for n in rows.column_names[1:]}
        owner = np.repeat(np.arange(len(flat["ids"])), flat["counts"])
        ids, strings = flat["ids"][owner], flat["strings"]
        found = {"known": strings == 0}
        fresh = np.flatnonzero(strings != 0)
        if len(fresh):
            found["known"][fresh] = ids[fresh] > _least(strings[fresh], ids[fresh])
        for side in kinds[1:]:
            found[side], part = np.zeros(len(ids), bool), flat[side]
            some = np.flatnonzero(part != 0)
            if len(some):
                differ = [_least(part[some], x[some]) != -_least(part[some], -x[some]) for x in (ids, strings)]
                found[side][some] = differ[0] & differ[1] & ~found["known"][some]
        del ids, strings
        kept = np.flatnonzero(found["known"] | found["lefts"] | found["rights"])
        kept = kept[np.argsort(owner[kept], kind="stable")]
        texts, first = np.unique(owner[kept], return_index=True)
        lists = []
        for kind in kinds:
            chosen = found[kind][kept]
            cuts = np.append(0, np.cumsum(chosen))[np.append(first, len(kept))]
            lists.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat["places"][kept[chosen]])))
        out = pa.RecordBatch.from_arrays([pa.array(flat["ids"][texts]), pa.array(flat["marks"][texts]), *lists],
                                         ["doc_id", "mark", *kinds])
        for k in range(0, len(out), 10_000):
            yield out.slice(k, 10_000)

    lists = ", ".join(f"{kind} array<int>" for kind in kinds)
    return (sent.repartition("bucket").mapInArrow(compared, f"doc_id long, mark int, {lists}")
            .groupBy("doc_id", "mark").agg(*[F.flatten(F.collect_list(k)).alias(k) for k in kinds]))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, _Texts]]:
    for first, data, bounds in bytetext.text_chunks(batch.column(2)):
        yield first, _Texts(data, bounds)


def find_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, repeats) for every row: what a document of smaller id already has.

    ``repeats`` is an array of (start, end) in bytes of the UTF-8 text: the maximal stretches
    covered by strings of LEAST bytes that also start in a document with a smaller doc_id. Texts
    are compared as they stand, and no string crosses two documents. Null and short texts have
    none. Rows of equal id don't repeat each other; rows without an id keep everything and
    aren't compared.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # An id that occurs with several texts is told apart by a hash of the text.
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("mark"), "text")
    sent = f"bucket int, {ENTRIES}"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, t in _chunks(batch):
                places, grams = t.anchors()
                text = np.searchsorted(t.starts, places, "right") - 1
                left, right = (np.minimum(x, most) for x, most in (
                    (places - t.starts[text], REACH), (t.ends[text] - places, LEAST)))
                around = t.hashes(places - REACH, PAD) ^ bytetext.mixed((left * PAD + right).astype(np.uint64))
                parts = [(t.hashes(at, HALF + GRAM) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                         for at in (places - HALF, places)]
                found.append((text + first, grams, (around | np.uint64(1)).view(np.int64),
                              *[x.view(np.int32) for x in parts], places - t.starts[text]))
            if sum(len(f[0]) for f in found):
                yield from _sent(batch, found, buckets)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, t in _chunks(batch):
                change = np.zeros((3, len(t.eight) + 1), np.int32)
                # strings through a known anchor are known; the others start on the shared side
                for k, (low, high) in enumerate(((REACH, 0), (REACH, HALF), (HALF, 0))):
                    near = batch.column(3 + k).slice(first, len(t.starts))
                    at = near.flatten().to_numpy() + np.repeat(t.starts, near.value_lengths().to_numpy())
                    np.add.at(change[k], at - low, 1)
                    np.add.at(change[k], at - high + 1, -1)
                known, *sides = np.cumsum(change[:, :-1], axis=1) > 0
                places = np.flatnonzero((sides[0] | sides[1]) & ~known & t.inside(LEAST))
                text = np.searchsorted(t.starts, places, "right") - 1
                strings = t.hashes(places, LEAST) | np.uint64(1)
                none = np.zeros(len(places), np.int32)
                found.append((text + first, (strings >> np.uint64(32)).astype(np.uint32), strings.view(np.int64),
                              none, none, places - t.starts[text]))
            if sum(len(f[0]) for f in found):
                yield from _sent(batch, found, buckets)

    known = texts.where("doc_id is not null")
    around = stored(_compared(known.mapInArrow(anchors, sent)), "anchors")
    unsure = known.join(around.where((F.size("lefts") > 0) | (F.size("rights") > 0)), ["doc_id", "mark"])
    single = stored(_compared(unsure.select("doc_id", "mark", "text", "known", "lefts", "rights").mapInArrow(strings, sent)), "strings")

    covered = around.select("doc_id", "mark", F.col("known").alias("anchors")).join(
        single.select("doc_id", "mark", F.col("known").alias("strings")), ["doc_id", "mark"], "full")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, *places in zip(*(batch.column(k) for k in (1, 2, 3)), strict=True):
                size = len(text.as_py().encode()) if text.is_valid else 0
                change = np.zeros(size + 1, np.int32)
                for found, before in zip(places, (REACH, 0), strict=True):
                    if found.is_valid:
                        at = found.values.to_numpy()
                        np.add.at(change, np.maximum(at - before, 0), 1)
                        np.add.at(change, np.minimum(at + LEAST, size), -1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]])))
                out.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            spans = pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), spans], ["doc_id", "text", "repeats"])

    return texts.join(covered, ["doc_id", "mark"], "left").select("doc_id", "text", "anchors", "strings") \
        .mapInArrow(merged, "doc_id long, text string, repeats array<struct<start:int,end:int>>")


def remove_repeats(found: DataFrame) -> DataFrame:
    """(doc_id, kept, repeats) from the rows of ``find_repeats``: the remaining bytes, joined up.

    The bytes kept may cut a character in two, so they are returned as binary.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data, at, parts = (text.as_py() or "").encode(), 0, []
                for span in spans.as_py():
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                out.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary()), batch.column(2)],
                                             ["doc_id", "kept", "repeats"])

    return found.mapInArrow(cut, "doc_id long, kept binary, repeats array<struct<start:int,end:int>>")
