"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments where no token can cross: before white space, and between a letter or
digit and a punctuation mark. Only a stretch of letters without either, such as a Chinese sentence,
stays whole. Each document keeps a tree of its segments with their characters and tokens
summed up. An edit finds its segments through the tree, encodes only these and one neighbour on
either side, whose text the cuts depend on, and corrects the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~\u2010-\u2027\u3001-\u3003\uff01\uff0c\uff1a\uff1b\uff1f])")
SEGMENT = 512  # characters before the next cut is looked for


@dataclass(frozen=True)
class Vocabulary:
    """A byte-pair vocabulary: token bytes and their ranks."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file of lines ``base64-token rank``, read on the machine that plans the job."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def counter(self) -> Callable[[str], int]:
        """A function giving a text's number of tokens."""
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return lambda text: len(encoding.encode_ordinary(text))


def segments(text: str) -> list[str]:
    """``text`` in pieces whose token counts add up to its own."""
    pieces, start = [], 0
    while cut := CUT.search(text, start + SEGMENT):
        pieces.append(text[start:cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


class SegmentTree:
    """Characters and tokens of a text's segments, summed up in two binary trees.

    Node 1 is the root, nodes 2k and 2k + 1 lie below node k, and the second half are the
    segments. A segment may become empty, so that edits never change the tree's shape.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> SegmentTree:
        pieces = segments(text)
        leaves = 1 << (len(pieces) - 1).bit_length()
        trees = []
        for values in (map(len, pieces), map(count, pieces)):
            nodes = [0] * leaves + list(values) + [0] * (leaves - len(pieces))
            for k in range(leaves - 1, 0, -1):
                nodes[k] = nodes[2 * k] + nodes[2 * k + 1]
            trees.append(nodes)
        return cls(*trees)

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment node that holds character ``place``, and the segment's first character."""
        node, start, leaves = 1, 0, len(self.chars) // 2
        place = min(place, self.chars[1] - 1)
        while node < leaves:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace text[start:end] by ``new``: the new text, and the characters encoded for it."""
        leaves = len(self.chars) // 2
        (first, left), (last, right) = self._leaf(start), self._leaf(max(start, end - 1))
        right += self.chars[last]
        # One untouched neighbour each way, passing over segments that earlier edits have emptied.
        reached = first
        while first > leaves and (first == reached or self.chars[first] < 2):
            first -= 1
            left -= self.chars[first]
        reached = last
        while last < 2 * leaves - 1 and (last == reached or self.chars[last] < 2):
            last += 1
            right += self.chars[last]
        region = text[left:start] + new + text[end:right]
        pieces, slots = segments(region), last - first + 1
        pieces = [*pieces[:slots - 1], "".join(pieces[slots - 1:])]
        for k in range(slots):
            piece = pieces[k] if k < len(pieces) else ""
            self._set(first + k, len(piece), count(piece))
        return text[:left] + region + text[right:], len(region)

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2


TREE = "segment_chars array<int>, segment_tokens array<int>"


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text, segment_chars, segment_tokens) for every row; other columns are left out.

    Element 1 (from 0) of ``segment_tokens`` is the text's number of tokens, 0 for a null or
    empty text. Keep the two arrays beside the text to apply edits later.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.counter()
        for batch in batches:
            trees = [SegmentTree.of(text.as_py() or "", count) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(x, pa.list_(pa.int32())) for x in
                                   ([t.chars for t in trees], [t.tokens for t in trees])]],
                ["doc_id", "text", "segment_chars", "segment_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, text string, {TREE}")


def apply_edits(counted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``count_tokens`` after edits, with text and trees brought up to date.

    ``counted`` also holds ``edits``, an array of (start, end, text): what replaces the code
    points from start up to end of the old text. Edits of one text must not overlap. Returns the
    columns of ``count_tokens``, old_tokens (the count before) and encoded_chars (the characters
    encoded for the edits). Rows with null or no edits stay as they are.
    """
    shared = counted.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "text", "segment_chars", "segment_tokens"]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.counter()
        for batch in batches:
            old = [t[1].as_py() for t in batch.column(3)]
            rows = batch.select(names).to_pylist() if (changes := [
                (k, e.as_py()) for k, e in enumerate(batch.column(4)) if e.is_valid and len(e)]) else None
            encoded = [0] * len(old)
            for k, edits in changes:
                row = rows[k]
                tree, text = SegmentTree(row["segment_chars"], row["segment_tokens"]), row["text"] or ""
                for edit in sorted(edits, key=lambda e: -e["start"]):
                    text, n = tree.edit(text, edit["start"], edit["end"], edit["text"] or "", count)
                    encoded[k] += n
                row["text"] = text
            columns = batch.columns[:4] if rows is None else [
                pa.array([row[n] for row in rows], batch.column(n).type) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(old, pa.int64()), pa.array(encoded, pa.int64())],
                [*names, "old_tokens", "encoded_chars"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.select(*names, "edits").mapInArrow(
        edited, f"doc_id {kind}, text string, {TREE}, old_tokens long, encoded_chars long")

