"""Context and target vectors of frequent words, on top of a model that predicts word classes.

A frequent word has vectors of its own, the other words of a class share theirs. The vectors of
the two words before a token add up to a prediction. Its products with the target vectors shift
the probability of each class, and of each word within its class. Both are normalised, so that
the probabilities of all words still sum up to one.

The vectors are trained by noise-contrastive estimation on every token of the corpus. In each
round all tasks start from the same weights, learn from their own texts, and their weights are
averaged. The noise is what the class model expects without the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 12  # most words with vectors of their own, unless another number is asked for
LEAST = 50  # occurrences that a word needs for them
SIZE = 16  # of the vectors
NOISE = 10.0  # noise tokens for each real one
DRAWN = 64  # noise words that the tokens of a class share in a training step
RATE, LIMIT = 0.1, 1.5  # LIMIT bounds each weight, so that no exponential overflows
BATCH = 1 << 14  # tokens in a training step
CELLS = 1 << 17  # most products of tokens and words held at once
ROUNDS = 8  # in a pass over the corpus; each learns from a share of the texts of its own
TASK_TOKENS = 1 << 19  # a task's texts in a round; each task sends all weights, so small ones cost too much
SLICES = 32  # that the weights are averaged in


@dataclass
class WordVectors:
    """Weights and what they are applied to.

    Symbols number the frequent words class by class; each class ends with the symbol of its
    other words. ``cuts`` has the first symbol of each class, ``share`` each symbol's part of its
    class, ``chances`` the class model's probabilities by context. The rows of ``weights`` are
    near, far and target vectors of the symbols, then the classes' targets. The last column has
    the sums of squared slopes that set the size of a row's steps.
    """

    words: np.ndarray
    symbols: np.ndarray
    cuts: np.ndarray
    share: np.ndarray
    chances: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, words: np.ndarray, kinds: np.ndarray, counts: np.ndarray, sizes: np.ndarray,
                  chances: np.ndarray, most: int = WORDS) -> WordVectors:
        """Vectors without effect for the ``most`` frequent words.

        ``kinds`` are the words' classes, ``sizes`` the classes' smoothed counts.
        """
        often = np.argsort(-counts, kind="stable")[:most]
        often = np.sort(often[counts[often] >= LEAST])
        words, kinds, counts = words[often], kinds[often], counts[often]
        cuts = np.append(0, np.cumsum(np.bincount(kinds, minlength=len(sizes)) + 1))
        symbols = np.empty(len(words), np.int64)
        symbols[np.argsort(kinds, kind="stable")] = np.arange(len(words)) + np.sort(kinds)
        share = np.zeros(cuts[-1])
        share[symbols] = (counts + 1) / sizes[kinds]
        share[cuts[1:] - 1] = 1 - np.add.reduceat(share, cuts[:-1])
        weights = np.zeros((3 * len(share) + len(sizes), SIZE + 1), np.float32)
        weights[:2 * len(share), :SIZE] = np.random.default_rng(0).normal(0, 0.1, (2 * len(share), SIZE))
        return cls(words, symbols, cuts, share.astype(np.float32), chances.astype(np.float32), weights)

    def parts(self) -> list[np.ndarray]:
        """Near, far and target vectors of the symbols, and the classes' targets."""
        return np.split(self.weights, np.arange(1, 4) * len(self.share))

    def numbered(self, words: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all tokens, of those before them, and of those before these."""
        symbols = self.cuts[kinds + 1] - 1
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            symbols = np.where(self.words[at] == words, self.symbols[at], symbols)
        end = self.symbols[self.words == 0][0] if (self.words == 0).any() else self.cuts[1] - 1
        near = np.append(end, symbols[:-1])
        far = np.append(end, near[:-1])
        far[np.append(0, kinds[:-1]) == 0] = end
        return symbols, near, far

    def _classes(self, kinds: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Tokens of one class and the class's symbols, for tokens in order of their classes."""
        bounds = np.append(0, np.cumsum(np.bincount(kinds, minlength=len(self.cuts) - 1)))
        for c in np.flatnonzero(np.diff(bounds)):
            own = slice(int(self.cuts[c]), int(self.cuts[c + 1]))
            step = max(1, CELLS // (own.stop - own.start))
            for k in range(bounds[c], bounds[c + 1], step):
                yield slice(k, min(k + step, bounds[c + 1])), own

    def gains(self, words: np.ndarray, kinds: np.ndarray, context: np.ndarray) -> np.ndarray:
        """What the vectors add to each token's log10 probability under the class model."""
        near, far, targets, classes = (np.ascontiguousarray(p[:, :SIZE]) for p in self.parts())
        symbols, before, earlier = self.numbered(words, kinds)
        order = np.argsort(kinds.astype(np.uint8), kind="stable")
        symbols, kinds, context = symbols[order], kinds[order], context[order]
        predicted = near[before[order]] + far[earlier[order]]
        gain = np.einsum("ij,ij->i", predicted, targets[symbols] + classes[kinds])
        for k in range(0, len(order), BATCH):
            part = slice(k, k + BATCH)
            score = predicted[part] @ classes.T
            gain[part] -= np.log(np.einsum("ij,ij->i", np.exp(score, out=score), self.chances[context[part]]))
        for rows, own in self._classes(kinds):
            score = predicted[rows] @ targets[own].T
            gain[rows] -= np.log(np.exp(score, out=score) @ self.share[own])
        out = np.empty(len(order))
        out[order] = gain / math.log(10)
        return out

    def learn(self, words: np.ndarray, kinds: np.ndarray, context: np.ndarray, rng: np.random.Generator) -> None:
        """Change the weights by one pass over these tokens."""
        symbols, before, earlier = self.numbered(words, kinds)
        order = rng.permutation(len(words))
        for k in range(0, len(order), BATCH):
            at = order[k:k + BATCH]
            at = at[np.argsort(kinds[at].astype(np.uint8), kind="stable")]
            self._step(symbols[at], before[at], earlier[at], kinds[at], context[at], rng)

    def _step(self, symbols: np.ndarray, before: np.ndarray, earlier: np.ndarray, kinds: np.ndarray,
              context: np.ndarray, rng: np.random.Generator) -> None:
        parts = self.parts()
        near, far, targets, classes = (np.ascontiguousarray(p[:, :SIZE]) for p in parts)
        predicted = near[before] + far[earlier]

        # Classes are few: their noise has its exact expectation.
        slope = _chance(predicted @ classes.T)
        at = np.arange(len(kinds)), kinds
        missed = 1 - slope[at]
        slope *= self.chances.take(context, axis=0)
        slope *= np.float32(NOISE)
        slope[at] -= missed
        back, class_slopes = slope @ classes, slope.T @ predicted

        real = targets.take(symbols, axis=0)
        missed = (1 - _chance(np.einsum("ij,ij->i", predicted, real)))[:, None]
        back -= missed * real
        slopes = -_summed(symbols, missed * predicted, len(targets))
        drawn, sums = [], []
        for rows, own in self._classes(kinds):
            noise, weight, mine = own, self.share[own] * np.float32(NOISE), predicted[rows]
            if len(weight) > DRAWN:
                upto = np.cumsum(weight)
                noise = np.searchsorted(upto[:-1], rng.random(DRAWN) * upto[-1], "right") + own.start
                weight = np.float32(NOISE / DRAWN)
            against = targets[noise]
            slope = _chance(mine @ against.T)
            slope *= weight
            back[rows] += slope @ against
            if noise is own:
                slopes[own] += slope.T @ mine
            else:
                drawn.append(noise)
                sums.append(slope.T @ mine)
        if drawn:
            slopes += _summed(np.concatenate(drawn), np.concatenate(sums), len(targets))

        for part, sums in zip(parts, (_summed(before, back, len(near)), _summed(earlier, back, len(far)), slopes,
                                      class_slopes), strict=True):
            _descend(part, sums)


def _chance(score: np.ndarray) -> np.ndarray:
    """The chance that a token of this score is real and not noise."""
    chance = np.tanh((score - np.float32(math.log(NOISE))) * np.float32(0.5))
    chance += 1
    chance *= np.float32(0.5)
    return chance


def _summed(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each key below n."""
    return np.stack([np.bincount(keys, column, n) for column in rows.T], axis=1).astype(np.float32)


def _descend(part: np.ndarray, slopes: np.ndarray) -> None:
    part[:, SIZE] += np.einsum("ij,ij->i", slopes, slopes) / SIZE
    moved = part[:, :SIZE] - np.float32(RATE) * slopes / np.sqrt(part[:, SIZE:] + np.float32(1e-8))
    part[:, :SIZE] = np.clip(moved, -LIMIT, LIMIT)


def train_vectors(documents: DataFrame, tokens: int, start: WordVectors, read: Callable, passes: int = 1) -> WordVectors:
    """``start`` trained on all texts; ``read`` gives chunks of (words, classes, contexts) of a text column.

    Every text is learned from ``passes`` times, however large the corpus is.
    """
    context = documents.sparkSession.sparkContext
    share = F.coalesce(F.crc32("text") % ROUNDS, F.lit(0))
    tasks = max(1, tokens // ROUNDS // TASK_TOKENS)
    kind = "slice int, n double, weights binary"

    def rows(n: float, slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(slices), pa.int32()), pa.array([n] * len(slices), pa.float64()),
             pa.array([w.astype(np.float32).tobytes() for w in slices.values()], pa.binary())], ["slice", "n", "weights"])

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = {}, {}
        for batch in batches:
            for k, size, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[k] = sums.get(k, 0) + size * np.frombuffer(weights, np.float32).astype(float)
                n[k] = n.get(k, 0) + size
        for k in sums:
            yield rows(n[k], {k: sums[k] / n[k]})

    for turn in range(ROUNDS * passes):
        shared = context.broadcast(start)

        def learned(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, n, rng = replace(shared.value, weights=shared.value.weights.copy()), 0, np.random.default_rng(turn)
            for batch in batches:
                for chunk in read(batch.column(0)):
                    own.learn(*chunk, rng)
                    n += len(chunk[0])
            if n:
                yield rows(n, dict(enumerate(np.array_split(own.weights.ravel(), SLICES))))

        found = documents.where(share == turn % ROUNDS).select("text").coalesce(tasks).mapInArrow(learned, kind) \
            .repartition("slice").mapInArrow(averaged, kind).collect()
        if found:
            found.sort(key=lambda r: r["slice"])
            weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in found])
            start = replace(start, weights=weights.reshape(start.weights.shape))
    return start
