"""Language-model scores: a log-bilinear neural model over words and word classes, and corpus counts.

Words fall into classes by their last two bytes, which tell languages and word forms apart. The
neural model predicts a token's class from the classes of the two tokens before it: context
matrices turn their vectors into a prediction, whose products with all class vectors give the
scores. It is trained by noise-contrastive estimation on class triples counted over the whole
training corpus. Within its class a word has its smoothed share of the corpus counts. Vectors of
the frequent words then shift both by the words before the token. All probabilities sum up to one.

Words are known by 64-bit hashes. Frequent words are looked up in a table of bounded size that
every task holds; all others are joined with the corpus counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm import bytetext
from segmentkit.llm.common import stored
from segmentkit.llm.word_vectors import WORDS, WordVectors, train_vectors

CLASSES = 64  # class 0 is the end of a text, which also stands before its first word
END = np.int64(0)  # the end's hash
SIZE = 16  # of the class vectors
NOISE = 10.0  # noise tokens for each real one
STEPS, RATE = 400, 0.05
HEAD_WORDS = 1 << 18  # most words in the table that every task holds, 4 MB
TRIPLE = -1  # stands for the class in rows that count class triples


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: first text, and for each token its text, word, class and context.

    Every text ends with the end token. A context is the last two classes as one number.
    """
    for first, data, bounds in bytetext.text_chunks(column):
        data, n = bytetext.LOWER[data], len(bounds) - 1
        starts, ends = bytetext.runs(bytetext.NOT_SPACE[data], bounds)
        text = bytetext.owners(starts, bounds)
        at = np.arange(len(starts)) + text
        words = np.full(len(starts) + n, END)
        words[at] = bytetext.run_hashes(data, starts, ends).view(np.int64)
        classes = np.zeros(len(words), np.int64)
        last = data[ends - 1].astype(np.int64)
        second = np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int64)
        classes[at] = 1 + (last * 31 + second) % (CLASSES - 1)
        owner = np.zeros(len(words), np.int64)
        owner[at] = text
        last_token = np.searchsorted(starts, bounds[1:]) + np.arange(n)
        owner[last_token] = np.arange(n)
        before = np.append(0, classes[:-1])
        earlier = np.append(0, before[:-1])
        earlier[np.append(0, last_token[:-1] + 1)] = 0
        yield first, owner, words, classes, earlier * CLASSES + before


def corpus_counts(documents: DataFrame) -> DataFrame:
    """(class, word, n) of all tokens; rows of class TRIPLE count class triples instead."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(c, w, t * CLASSES + c) for _, _, w, c, t in _tokens(batch.column(0))]
            if not parts:
                continue
            classes, words, triples = (np.concatenate(x) for x in zip(*parts, strict=True))
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            seen, times = np.unique(triples, return_counts=True)
            for kinds, keys, sums in ((classes[first], found, n), (np.full(len(seen), TRIPLE), seen, times)):
                for k in range(0, len(keys), 1 << 16):
                    part = slice(k, k + (1 << 16))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(kinds[part], pa.int32()), pa.array(keys[part]), pa.array(sums[part], pa.int64())],
                        ["class", "word", "n"])

    return (documents.select("text").mapInArrow(counted, "class int, word long, n long")
            .groupBy("class", "word").agg(F.sum("n").alias("n")))


def train_classes(triples: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each context, from counts[context, class].

    The counts cover every pair of real token and context, and the noise follows the classes'
    own frequencies, so each step takes the estimation's exact gradient over the whole corpus
    instead of drawing samples. The result is normalised over the classes.
    """
    rng = np.random.default_rng(0)
    seen = triples.sum(axis=1)
    noise = (triples.sum(axis=0) + 1) / (triples.sum() + CLASSES)
    real, total = triples / max(1, triples.sum()), (seen / max(1, seen.sum()))[:, None]
    earlier, before = np.divmod(np.arange(CLASSES ** 2), CLASSES)
    p = {"vectors": rng.normal(0, 0.1, (CLASSES, SIZE)), "targets": rng.normal(0, 0.1, (CLASSES, SIZE)),
         "near": np.eye(SIZE), "far": np.eye(SIZE) * 0.5, "bias": np.log(noise)}
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}

    def scores() -> tuple[np.ndarray, np.ndarray]:
        predicted = (p["vectors"] @ p["near"])[before] + (p["vectors"] @ p["far"])[earlier]
        return predicted, predicted @ p["targets"].T + p["bias"]

    for step in range(1, STEPS + 1):
        predicted, score = scores()
        chance = 1 / (1 + np.exp(-np.clip(score - np.log(NOISE * noise), -30, 30)))
        slope = NOISE * total * noise * chance - real * (1 - chance)
        back = slope @ p["targets"]
        near, far = (back.reshape(CLASSES, CLASSES, SIZE).sum(axis=a) for a in (0, 1))
        slopes = {"targets": slope.T @ predicted, "bias": slope.sum(axis=0), "near": p["vectors"].T @ near,
                  "far": p["vectors"].T @ far, "vectors": near @ p["near"].T + far @ p["far"].T}
        for k, g in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p[k] -= RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    score = scores()[1]
    score -= score.max(axis=1, keepdims=True)
    return (score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / math.log(10)


@dataclass
class LanguageModel:
    """What scoring needs in every task; ``counts`` has the rest of the words.

    ``tokens`` and ``words`` are the corpus's tokens and distinct tokens, ``class_size`` log10 of
    each class's tokens and words plus one. ``head`` are the hashes of the frequent words in
    order, ``head_counts`` their counts. ``vectors`` are those of the most frequent words.
    """

    classes: np.ndarray
    class_size: np.ndarray
    head: np.ndarray
    head_counts: np.ndarray
    vectors: WordVectors
    tokens: int
    words: int
    counts: DataFrame


def train_language_model(documents: DataFrame, vector_words: int = WORDS, passes: int = 1) -> LanguageModel:
    """A model of the texts in ``documents``. Null texts count as empty; no rows are allowed.

    The ``vector_words`` most frequent words get vectors of their own, learned in ``passes`` over
    all texts. More of either fits the corpus more closely and takes longer.
    """
    counts = stored(corpus_counts(documents), "word-counts")
    words = counts.where(F.col("class") != TRIPLE)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = np.zeros(CLASSES ** 3)
        for batch in batches:
            triples[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
        table = train_classes(triples.reshape(-1, CLASSES)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], ["classes"])

    # At most CLASSES cubed rows meet in the one task that trains.
    row = counts.where(F.col("class") == TRIPLE).select("word", "n").repartition(1) \
        .mapInArrow(fitted, "classes binary").first()
    classes = np.frombuffer(row["classes"], np.float32) if row else \
        np.full(CLASSES ** 3, -math.log10(CLASSES), np.float32)

    size, tokens, distinct = np.zeros(CLASSES), 0, 0
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("n").alias("v")).collect():
        size[r["class"]] = r["n"] + r["v"]
        tokens, distinct = tokens + r["n"], distinct + r["v"]

    # The most frequent words, as many whole steps of frequency as fit.
    step = F.floor(F.log2("n") * 16)
    least, room = math.inf, HEAD_WORDS
    for r in sorted(words.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        if (room := room - r["count"]) < 0:
            break
        least = r["step"]
    head = words.where(step >= least).toArrow().sort_by("word")
    classes, known, n = classes.reshape(-1, CLASSES), head["word"].to_numpy(), head["n"].to_numpy()
    vectors = train_vectors(
        documents, tokens, WordVectors.untrained(known, head["class"].to_numpy(), n, size + 1, 10.0 ** classes, vector_words),
        lambda column: ((w, c, t) for _, _, w, c, t in _tokens(column)), passes)
    return LanguageModel(classes, np.log10(size + 1), known, n, vectors, tokens, distinct,
                         words.where(step < least).select("word", "n"))


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of every row's text, its end included.

    Returns doc_id, n_tokens, n_known (tokens that the training corpus has), base_score (each
    token by its smoothed share of all tokens) and score (the neural model). A null text is
    empty and consists of its end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.classes, model.class_size, model.head, model.head_counts, model.vectors))
    known_all = math.log10(model.tokens + model.words + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, class_size, head, head_counts, vectors = shared.value
        logs = np.log10(head_counts + 1.0)
        for batch in batches:
            for first, text, words, kinds, context in _tokens(batch.column(1)):
                n = int(text[-1]) + 1
                at = np.minimum(np.searchsorted(head, words), max(0, len(head) - 1))
                hit = head[at] == words if len(head) else np.zeros(len(words), bool)
                share = np.where(hit, logs[at], 0.0) if len(head) else np.zeros(len(words))
                inside = classes[context, kinds] - class_size[kinds] + vectors.gains(words, kinds, context)
                tail = np.flatnonzero(~hit)
                cuts = np.searchsorted(text[tail], np.arange(n + 1))
                total = np.bincount(text, minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(total, pa.int64()),
                     pa.array(np.bincount(text, hit, n).astype(np.int64)),
                     pa.array(np.bincount(text, share, n) - total * known_all),
                     pa.array(np.bincount(text, share + inside, n)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words[tail], pa.int64()))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "tail"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    parts = stored(documents.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, tail array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row", F.explode("tail").alias("word")).join(model.counts, "word") \
        .groupBy("row").agg(F.count("n").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_share"))
    more = F.coalesce("_share", F.lit(0.0))
    return parts.drop("tail").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
