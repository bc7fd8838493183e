"""Benchmark decontamination: find benchmark passages that documents repeat word for word.

Every shard of documents gets a suffix array over its words: word positions sorted by the words
that follow them. Each suffix of the benchmark texts is looked up in it by binary search. The
range found gives every place where the passage occurs, and following it further gives the
longest verbatim match and its location.

Texts are compared as lower-case words of ASCII letters, digits and characters outside ASCII.
A passage is a window of consecutive words; a benchmark text shorter than the window counts as
one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm import bytetext
from segmentkit.llm.common import keep_rows

WORD_KIND = np.zeros(256, np.uint8)
WORD_KIND[0x80:] = 1
for _first, _last in ("09", "az"):
    WORD_KIND[ord(_first):ord(_last) + 1] = 1
KEY_WORDS = 4  # words in one sort key of the suffix arrays
BLOCK_WORDS = 2_000_000  # benchmark words searched at a time, 16 MB


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk of texts: first text, number of texts, word hashes, words before each text."""
    for first, data, bounds in bytetext.text_chunks(column):
        data = bytetext.LOWER[data]
        starts, ends = bytetext.runs(WORD_KIND[data], bounds)
        yield (first, len(bounds) - 1, bytetext.run_hashes(data, starts, ends),
               np.searchsorted(starts, bounds))


def _keys(words: np.ndarray) -> np.ndarray:
    """For each position 16 bits of each of the next KEY_WORDS words, the first word highest."""
    short = np.append(words >> np.uint64(48), np.zeros(KEY_WORDS, np.uint64))
    keys = np.zeros(len(words), np.uint64)
    for k in range(KEY_WORDS):
        keys = (keys << np.uint64(16)) | short[k:k + len(words)]
    return keys


def _suffix_order(keys: np.ndarray, at: np.ndarray, parts: int) -> np.ndarray:
    """For the suffixes at ``at`` byte strings that sort like their next ``parts`` * KEY_WORDS words."""
    keys = np.append(keys, np.uint64(0))
    columns = [keys[np.minimum(at + KEY_WORDS * k, len(keys) - 1)] for k in range(parts)]
    return np.stack(columns, axis=1).astype(">u8").view(f"S{8 * parts}").ravel()


def _joined(kinds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit value for each pair of what came before and the next word."""
    return bytetext.mixed(kinds * bytetext.BASE + words)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the repeats of each index numbered from 0."""
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Passages:
    """The suffixes of a block of benchmark texts that start a passage, equal passages together.

    ``group`` numbers the different passages; ``lead`` is the first suffix of each. Searching
    only these keeps the work linear where documents and benchmark repeat the same words.
    """

    def __init__(self, items: list[str | None], texts: list[np.ndarray], window: int):
        self.items = items
        self.words = np.concatenate([*texts, np.empty(0, np.uint64)])
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        self.item, nth = _spread(np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0))
        self.start = nth + (ends - sizes)[self.item]
        self.end = ends[self.item]
        length = np.minimum(window, self.end - self.start)
        content = length.astype(np.uint64)
        for k in range(window):
            longer = length > k
            content[longer] = _joined(content[longer], self.words[self.start[longer] + k])
        _, self.lead, self.group = np.unique(content, return_index=True, return_inverse=True)
        self.length = length[self.lead]
        self.members = np.argsort(self.group, kind="stable")
        self.sizes = np.bincount(self.group, minlength=len(self.lead))
        self.first = np.cumsum(self.sizes) - self.sizes

        self.parts = -(-window // KEY_WORDS)
        keys, low, high = _keys(self.words), [], []
        for k in range(self.parts):
            known = np.clip(self.length - KEY_WORDS * k, 0, KEY_WORDS)
            rest = np.array([(1 << (64 - 16 * n)) - 1 for n in range(KEY_WORDS + 1)], np.uint64)[known]
            part = np.append(keys, np.uint64(0))[np.minimum(self.start[self.lead] + KEY_WORDS * k, len(keys))]
            low.append(part & ~rest)
            high.append(part | rest)
        self.low, self.high = low[0], high[0]
        self.lowest, self.highest = (np.stack(x, axis=1).astype(">u8").view(f"S{8 * self.parts}").ravel()
                                     for x in (low, high))

    def matches(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(group, position) of every place where a passage occurs in a shard.

        ``ends`` has for each position the end of its document; no match crosses it.
        """
        keys = _keys(words)
        suffixes = np.argsort(keys)
        in_order = keys[suffixes]
        # Only suffixes that begin like some passage are sorted by all words of a window.
        edges = np.zeros(len(keys) + 1, np.int64)
        np.add.at(edges, np.searchsorted(in_order, self.low, "left"), 1)
        np.add.at(edges, np.searchsorted(in_order, self.high, "right"), -1)
        suffixes = suffixes[np.cumsum(edges[:-1]) > 0]
        in_order = _suffix_order(keys, suffixes, self.parts)
        order = np.argsort(in_order, kind="stable")
        suffixes, in_order = suffixes[order], in_order[order]
        left = np.searchsorted(in_order, self.lowest, "left")
        group, nth = _spread(np.searchsorted(in_order, self.highest, "right") - left)
        at = suffixes[left[group] + nth]
        same = at + self.length[group] <= ends[at]
        group, at = group[same], at[same]
        for k in range(int(self.length.max(initial=0))):
            same = (self.length[group] <= k) | (
                self.words[np.minimum(self.start[self.lead[group]] + k, len(self.words) - 1)]
                == words[np.minimum(at + k, len(words) - 1)])
            group, at = group[same], at[same]
        return group, at

    def longest(self, words: np.ndarray, ends: np.ndarray, group: np.ndarray,
                at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each match its length in words when followed as far as any benchmark text goes, and
        the first suffix that goes so far.

        Both sides move on word by word; suffixes that are equal so far count as one.
        """
        matched, suffix = self.length[group], self.lead[group]
        seen = np.zeros(len(self.lead), bool)
        seen[group] = True
        mine = np.flatnonzero(seen[self.group])
        kind, going, its = self.group[mine], np.arange(len(at)), group
        upto = self.start[mine] + self.length[kind]
        while len(going):
            more = upto < self.end[mine]
            mine, kind, upto = mine[more], kind[more], upto[more]
            next_at = at[going] + matched[going]
            more = next_at < ends[at[going]]
            going, its, next_at = going[more], its[more], next_at[more]
            if not len(mine) or not len(going):
                break
            known, lead, kind = np.unique(_joined(kind.astype(np.uint64), self.words[upto]),
                                          return_index=True, return_inverse=True)
            wanted = _joined(its.astype(np.uint64), words[next_at])
            its = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            same = known[its] == wanted
            going, its = going[same], its[same]
            matched[going] += 1
            suffix[going] = mine[lead[its]]
            reached = np.zeros(len(known), bool)
            reached[its] = True
            reached = reached[kind]
            mine, kind, upto = mine[reached], kind[reached], upto[reached] + 1
        return matched, suffix

    def texts_of(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into ``groups``, benchmark text) for all texts that hold these passages."""
        index, nth = _spread(self.sizes[groups])
        return index, self.item[self.members[self.first[groups][index] + nth]]


def benchmark_passages(benchmark: DataFrame, window: int = 10) -> list[Passages]:
    """The passages of ``benchmark`` (item_id, text), in blocks of at most BLOCK_WORDS words.

    A single longer text makes a block of its own. Null and wordless texts have no passages.
    Texts without an id come last, so that of equal matches one with an id is named.
    """
    blocks, items, texts = [], [], []
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    named = F.col("item_id").isNotNull()
    for row in chain(rows.where(named).toLocalIterator(), rows.where(~named).toLocalIterator()):
        found = [words for _, _, words, _ in _words(pa.array([row["text"]], pa.string()))]
        if items and sum(map(len, texts)) + sum(map(len, found)) > BLOCK_WORDS:
            blocks.append(Passages(items, texts, window))
            items, texts = [], []
        items.append(row["item_id"])
        texts.append(np.concatenate(found))
    return [*blocks, Passages(items, texts, window)]


def _found(column: pa.Array, blocks: list) -> dict[str, list]:
    out = {"n_words": [], "hits": [], "items": [], "longest": [], "longest_item": [], "longest_start": []}
    for _, n, words, cuts in _words(column):
        ends = np.repeat(cuts[1:], np.diff(cuts))
        owner = np.repeat(np.arange(n), np.diff(cuts))
        cover = np.zeros(len(words) + 1, np.int64)
        items, best = [set() for _ in range(n)], [(0, None, None)] * n
        for block in blocks:
            p = block.value
            group, at = p.matches(words, ends)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + p.length[group], -1)
            pairs = np.unique(owner[at] * len(p.lead) + group)
            index, text = p.texts_of(pairs % max(len(p.lead), 1))
            for pair in np.unique(pairs[index] // max(len(p.lead), 1) * len(p.items) + text).tolist():
                items[pair // len(p.items)].add(p.items[pair % len(p.items)])
            matched, suffix = p.longest(words, ends, group, at)
            order = np.lexsort([suffix, at, -matched, owner[at]])
            for k in order[np.unique(owner[at[order]], return_index=True)[1]].tolist():
                text = owner[at[k]]
                if matched[k] > best[text][0]:
                    best[text] = (int(matched[k]), p.items[p.item[suffix[k]]], int(at[k] - cuts[text]))
        hit = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
        out["n_words"] += np.diff(cuts).tolist()
        out["hits"] += np.diff(hit[cuts]).tolist()
        out["items"] += [sorted(x - {None}) for x in items]
        for name, values in zip(("longest", "longest_item", "longest_start"), zip(*best, strict=True), strict=True):
            out[name] += values
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For every document the benchmark passages that it holds.

    Returns doc_id, n_words, n_hit (words inside any passage), items (ids of benchmark texts
    with a passage in the document, as sorted strings), longest_match (words of the longest
    verbatim match), longest_item and longest_start (the benchmark text it comes from and the
    document word it starts at; null without a match). A null text has no words. Benchmark texts
    without an id count in all but the ids.
    """
    context = documents.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in benchmark_passages(benchmark, window)]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _found(batch.column(1), blocks)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(x["n_words"], pa.int64()), pa.array(x["hits"], pa.int64()),
                 pa.array(x["items"], pa.list_(pa.string())), pa.array(x["longest"], pa.int64()),
                 pa.array(x["longest_item"], pa.string()), pa.array(x["longest_start"], pa.int64())],
                ["doc_id", "n_words", "n_hit", "items", "longest_match", "longest_item", "longest_start"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        searched, f"doc_id {kind}, n_words long, n_hit long, items array<string>, longest_match long, "
                  "longest_item string, longest_start long")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    context = documents.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in benchmark_passages(benchmark, window)]
    return keep_rows(documents, lambda column: np.array(_found(column, blocks)["hits"], np.int64) == 0)
