"""Quality classifier: logistic regression on hashed word n-grams.

A text is cut into words and stretches of punctuation. A token equal to the one before it
becomes a repeat mark, so that repetition itself is a word the model can weigh. Single tokens
and pairs are hashed into a fixed number of weights, which follow-the-regularised-leader
updates learn from labelled texts. The score of a text is the logistic function of a sparse
dot product: the sum of its n-grams' weights over their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm import bytetext
from segmentkit.llm.common import keep_rows

#: 0 for white space and control characters, 1 for letters and digits, 2 for punctuation.
TOKEN_KIND = np.full(256, 2, np.uint8)
TOKEN_KIND[:0x21] = 0
TOKEN_KIND[0x7F:] = 1
for _first, _last in ("09", "AZ", "az"):
    TOKEN_KIND[ord(_first):ord(_last) + 1] = 1
REPEAT = np.uint64(1)
PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class QualityTraining:
    """Settings of the training run.

    ``max_documents`` bounds the labelled texts that the model is fitted on: those with the
    smallest hash of their id. ``bits`` sets the number of hashed weights, 2 ** bits.
    ``scale`` multiplies the n-grams' relative frequencies. The rest are the usual settings of
    the update rule.
    """

    max_documents: int = 12_000
    bits: int = 20
    epochs: int = 3
    scale: float = 10.0
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01


def _ngrams(data: np.ndarray, bounds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hashed n-gram) of every token and every pair of neighbours."""
    starts, ends = bytetext.runs(TOKEN_KIND[data], bounds)
    words, text = bytetext.run_hashes(data, starts, ends), bytetext.owners(starts, bounds)
    same_text = text[1:] == text[:-1]
    tokens = words.copy()
    tokens[1:][same_text & (words[1:] == words[:-1])] = REPEAT
    pairs = bytetext.mixed(tokens[:-1] * PAIR + tokens[1:])[same_text]
    grams = np.concatenate([bytetext.mixed(tokens), pairs]) >> np.uint64(64 - bits)
    return np.concatenate([text, text[1:][same_text]]), grams.astype(np.int64)


def _features(labelled: DataFrame, bits: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in bytetext.text_chunks(batch.column(2)):
                text, grams = _ngrams(data, bounds, bits)
                keys, counts = np.unique((text << bits) | grams, return_counts=True)
                cuts = np.searchsorted(keys >> bits, np.arange(len(bounds)))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32()))
                         for x in (keys & ((1 << bits) - 1), counts)]
                rows = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *lists],
                                                 ["place", "label", "grams", "counts"])

    return (labelled.select("place", "label", "text")
            .mapInArrow(hashed, "place long, label int, grams array<int>, counts array<int>"))


def train_quality(labelled: DataFrame, settings: QualityTraining = QualityTraining()) -> np.ndarray:
    """Weights learned from ``labelled`` (doc_id, text, label 0 or 1); the last one is the bias.

    At most ``settings.max_documents`` texts are used, in the order of their ids' hashes, so
    that the same table always gives the same model. Rows without a label are left out. With no
    rows at all every weight is zero and every text scores one half.
    """
    s = settings

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                        (np.append(x.values.to_numpy(), 1 << s.bits) for x in batch.column(2)),
                        (x.values.to_numpy() for x in batch.column(3)), strict=True)
        rows.sort(key=lambda row: (row[0], row[1], len(row[2])))
        z, n = np.zeros((1 << s.bits) + 1), np.zeros((1 << s.bits) + 1)

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            pull = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
            return -pull / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)

        for _ in range(s.epochs):
            for _, label, at, counts in rows:
                x = np.append(counts * (s.scale / max(1, counts.sum())), 1.0)
                zs, ns = z[at], n[at]
                w = weights(zs, ns)
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                grown = ns + slope * slope
                z[at] = zs + slope - (np.sqrt(grown) - np.sqrt(ns)) / s.alpha * w
                n[at] = grown
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights(z, n).astype(np.float32).tobytes()], pa.binary())], ["weights"])

    sample = (labelled.where(F.col("label").isNotNull())
              .select(F.xxhash64("doc_id").alias("place"), F.col("label").cast("int").alias("label"), "text"))
    # The bounded set of labelled texts meets in one task, where the updates follow each other.
    model = _features(sample, s.bits).repartition(1).mapInArrow(fitted, "weights binary").first()
    return np.frombuffer(model["weights"], np.float32) if model else np.zeros((1 << s.bits) + 1, np.float32)


def training_sample(documents: DataFrame, labels: DataFrame, label: str,
                    settings: QualityTraining = QualityTraining()) -> DataFrame:
    """(doc_id, text, label) of the labelled documents to train on, a bounded number of them."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(settings.max_documents))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def text_scores(column: pa.Array, weights: np.ndarray, scale: float = QualityTraining.scale) -> np.ndarray:
    """The chance, from 0 to 1, that each text deserves label 1."""
    bits, out = (len(weights) - 1).bit_length() - 1, np.empty(len(column))
    for first, data, bounds in bytetext.text_chunks(column):
        text, grams = _ngrams(data, bounds, bits)
        n = len(bounds) - 1
        total = np.bincount(text, weights[grams], n) / np.maximum(1, np.bincount(text, minlength=n))
        out[first:first + n] = 1 / (1 + np.exp(-(total * scale + weights[-1])))
    return out


def score_quality(documents: DataFrame, weights: np.ndarray,
                  scale: float = QualityTraining.scale) -> DataFrame:
    """(doc_id, score) for every row; null and empty texts get the model's bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # 4 MB at 20 bits

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(batch.column(1), shared.value, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    return keep_rows(documents, lambda column: text_scores(column, shared.value) >= least)
