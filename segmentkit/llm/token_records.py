"""Token ids of documents in length-delimited binary files, with an index for reads in any order.

Every document is one record, framed like the public TFRecord format, so that its readers open
the files too: the payload's length (8 bytes), the masked CRC-32C of the length, the payload and
its masked CRC-32C, all little-endian. The payload holds the token ids, in two bytes each where
the vocabulary allows and else in four. One file holds the documents of one range of ids; the
index, an ordinary table, says where each record lies. Shuffled training reads reorder the
index, never the files.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmentkit.llm.common import stored
from segmentkit.sources.tables import scratch_path

SLICE_BYTES = 6 << 20  # text encoded, or records read, at once
CACHED_PIECES = 200_000
BLOCK = 256  # bytes whose checksums numpy works out side by side


def _advance(state: np.ndarray) -> np.ndarray:
    """CRC-32C registers after four more bytes, which are already mixed into them."""
    return (TABLES[3][state & 255] ^ TABLES[2][(state >> 8) & 255]
            ^ TABLES[1][(state >> 16) & 255] ^ TABLES[0][state >> 24])


def _byte_tables() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0x82F63B78), np.uint32(0))
    tables = [table]
    for _ in range(3):
        tables.append((tables[-1] >> 8) ^ table[tables[-1] & 255])
    return np.array(tables)


TABLES = _byte_tables()
SKIP_BLOCK = np.array([np.arange(256, dtype=np.uint32) << shift for shift in (0, 8, 16, 24)])
for _ in range(BLOCK // 4):
    SKIP_BLOCK = _advance(SKIP_BLOCK)


def masked_checksums(parts: list) -> np.ndarray:
    """The masked CRC-32C of each of ``parts`` (bytes-like, none empty), as unsigned 32-bit numbers."""
    sizes = np.array([len(p) for p in parts], np.int64)
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)  # zeros before a part leave its checksum alone
    for part, size, end in zip(parts, sizes.tolist(), (ends * BLOCK).tolist(), strict=True):
        padded[end - size:end] = np.frombuffer(part, np.uint8)
        padded[end - size:min(end, end - size + 4)] ^= 255
    columns = np.ascontiguousarray(padded.view("<u4").reshape(-1, BLOCK // 4).T)
    each = np.zeros(len(padded) // BLOCK, np.uint32)
    for column in columns:
        each = _advance(each ^ column)
    state = np.zeros(len(parts), np.uint32)
    for k in range(int(blocks.max(initial=0))):
        going = np.flatnonzero(blocks > k)
        old = state[going]
        state[going] = (SKIP_BLOCK[0][old & 255] ^ SKIP_BLOCK[1][(old >> 8) & 255] ^ SKIP_BLOCK[2][(old >> 16) & 255]
                        ^ SKIP_BLOCK[3][old >> 24] ^ each[(ends - blocks)[going] + k])
    short = sizes < 4
    state[short] ^= np.uint32(0xFFFFFFFF) >> (8 * sizes[short]).astype(np.uint32)
    crc = ~state
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def _expand(bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions bounds[c]:bounds[c + 1] for each code c in turn, and how many each has."""
    counts = bounds[codes + 1] - bounds[codes]
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(bounds[codes] - before, counts), counts


#: Bytes as the characters that stand for them in byte-level vocabularies: printable ones as
#: themselves, the others counted on from 256.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


class WordwiseEncoder:
    """Encodes texts by encoding each distinct word once.

    Only for tokenizers that drop white space and never join letters with the punctuation after
    them; the ids are then the same as for whole texts.
    """

    def __init__(self, settings: str):
        self.tokenizer = Tokenizer.from_str(settings)
        self.model = self.tokenizer.model
        self.known, self.older = {}, {}
        words = ["plain", "größe", "élève", "x"]  # letters only: these may skip all but the vocabulary
        self.direct = [self._letters(w) for w in words] == self._whole(words)

    def _letters(self, word: str) -> bytes:
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def _whole(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. Those met lately stay known, up to twice CACHED_PIECES of them."""
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        others = []
        for piece in pieces:
            if piece not in self.known:
                if piece in self.older:
                    self.known[piece] = self.older[piece]
                elif self.direct and (low := piece.lower()).isalpha() and max(low) < "\u0180":
                    self.known[piece] = self._letters(low)
                else:
                    others.append(piece)
        for k in range(0, len(others), 5000):
            part = others[k:k + 5000]
            self.known.update(zip(part, self._whole(part), strict=True))
        return [self.known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the bounds of each text in it."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        # Words that differ in case or in the marks after them share most of their ids. Special
        # tokens, written <|name|>, are matched as they stand.
        plain = pc.if_else(pc.match_substring(words.dictionary, "<|"), words.dictionary, pc.ascii_lower(words.dictionary))
        split_words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(plain, r"([\p{L}\p{N}])([.,;:!?]+)$", r"\1 \2"))
        pieces = split_words.flatten().dictionary_encode()
        ids = self._piece_ids(pieces.dictionary.to_pylist())
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        at, counts = _expand(bounds, pieces.indices.to_numpy())
        flat, counts = flat[at], np.append(0, np.cumsum(counts))
        word_bounds = counts[split_words.offsets.to_numpy() - split_words.offsets[0].as_py()]
        at, counts = _expand(word_bounds, words.indices.to_numpy())
        ends = np.append(0, np.cumsum(counts))
        return flat[at], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(maxsize=1)
def _encoder(settings: str) -> WordwiseEncoder:
    """The encoder stays with the Python worker, so that later tasks know its words."""
    return WordwiseEncoder(settings)


def _slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about SLICE_BYTES, each with the index of its first text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(int(np.searchsorted(sizes, before + SLICE_BYTES, "right")), first + 1)
        yield first, column.slice(first, last - first)
        first = last


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def write_token_records(documents: DataFrame, tokenizer_file: str, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into record files in ascending order of ``doc_id``.

    ``tokenizer_file`` is a settings file of the tokenizers library for words (see
    WordwiseEncoder); the driver reads it. Each document ends with ``end_id``; a null or empty
    text has nothing else. Null ids come first, repeated ids stay, and an empty table gives an
    empty index. ``folder`` defaults to a new one in the cluster's shared folder.

    Returns the index: doc_id, start (ids of all documents before it), n_ids, id_bytes, file and
    offset. It lists only files of finished tasks, so what a lost executor left is never read.
    """
    spark = documents.sparkSession
    folder = folder or scratch_path(spark, "token-records")
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()
    id_bytes = 2 if max(Tokenizer.from_str(settings).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    settings = spark.sparkContext.broadcast(settings)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(settings.value), TaskContext.get().partitionId()
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        name = f"{shard:06d}-{uuid.uuid4().hex}.tfrecord"
        offset = before = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for first, texts in _slices(batch.column(1)):
                    ids, bounds = encoder.encode(pc.fill_null(texts, ""))
                    counts = np.diff(bounds) + 1
                    ends = np.cumsum(counts)
                    full = np.full(int(ends[-1]), end_id, f"<u{id_bytes}")
                    inside = np.ones(len(full), bool)
                    inside[ends - 1] = False
                    full[inside] = ids
                    payloads = [memoryview(full[a:b]).cast("B") for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                    lengths = [n.tobytes() for n in (counts * id_bytes).astype("<u8")]
                    marks = masked_checksums([*lengths, *payloads]).astype("<u4")
                    frames = zip(lengths, marks[:len(lengths)], payloads, marks[len(lengths):], strict=True)
                    out.write(b"".join(chain.from_iterable(frames)))
                    sizes = counts * id_bytes + 16
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(texts)), pa.array(np.full(len(texts), shard, np.int32)),
                         pa.array(before + ends - counts), pa.array(counts), pa.array([name] * len(texts)),
                         pa.array(offset + np.cumsum(sizes) - sizes)],
                        ["doc_id", "shard", "before", "n_ids", "name", "offset"])
                    offset, before = offset + int(sizes.sum()), before + int(ends[-1])

    kind = documents.schema["doc_id"].dataType.simpleString()
    index = stored(
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(written, f"doc_id {kind}, shard int, before long, n_ids long, name string, offset long"), "token-index")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_ids").alias("ids")) \
        .select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("ids_before"))
    return index.join(shards, "shard").select(
        "doc_id", (F.col("ids_before") + F.col("before")).alias("start"), "n_ids", F.lit(id_bytes).alias("id_bytes"),
        F.concat(F.lit(f"{folder}/"), "name").alias("file"), "offset")


def _record_runs(files: list[str], offsets: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of index rows whose records follow each other in a file, up to SLICE_BYTES each."""
    first = 0
    for k in range(1, len(files) + 1):
        if (k == len(files) or files[k] != files[first] or offsets[k] != offsets[k - 1] + sizes[k - 1]
                or offsets[k] + sizes[k] - offsets[first] > SLICE_BYTES):
            yield first, k
            first = k


def read_token_records(index: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every row of ``index``, in its order.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers. Records that follow
    each other are read together. A record that doesn't match its checksums raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width, files = batch.column(3).to_numpy(), batch.column(4).to_pylist()
            offsets = batch.column(5).to_numpy()
            sizes = batch.column(2).to_numpy() * width + 16
            for first, last in _record_runs(files, offsets, sizes):
                store, path = _open_folder(files[first])
                with store.open_input_file(path) as file:
                    data = memoryview(file.read_at(int(sizes[first:last].sum()), int(offsets[first])))
                at = np.cumsum(sizes[first:last]) - sizes[first:last]
                frames = [data[a:a + n] for a, n in zip(at.tolist(), sizes[first:last].tolist(), strict=True)]
                marks = masked_checksums([*[f[:8] for f in frames], *[f[12:-4] for f in frames]])
                written = np.frombuffer(b"".join([*[f[8:12] for f in frames], *[f[-4:] for f in frames]]), "<u4")
                if not np.array_equal(marks, written):
                    raise ValueError(f"damaged record in {files[first]}")
                ids = [np.frombuffer(f[12:-4], f"<u{w}").astype("<u4").tobytes()
                       for f, w in zip(frames, width[first:last], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(first, last - first) for k in (0, 1)], pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.select("doc_id", "start", "n_ids", "id_bytes", "file", "offset") \
        .mapInArrow(read, f"doc_id {kind}, start long, ids binary")
