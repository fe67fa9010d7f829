"""Score texts for toxicity from bags of character n-grams.

A word is the bag of its character n-grams, each with an embedding vector; a passage of a
few words is the average of its vectors, which a linear softmax turns into a probability.
Vectors and softmax are trained together. A misspelt or unseen word shares n-grams with
those that were seen. A text is as toxic as its most toxic passage: a few insults in a
long text count as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.llm.sampling import first_by_hash
from partledger.llm.text_arrays import Words, pieces, prefix_hashes, span_hashes, word_bytes

GRAM_LENGTHS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
PASSAGE_WORDS = 5
#: Labelled texts of each label that the model learns from at most.
TRAIN_TEXTS = 1500
#: Characters that training takes of one text: all of a shorter one, the most telling stretches of a longer one.
TRAIN_CHARS = 8_000
STRETCH_WORDS = 60


def _grams(piece: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: buckets by position, and the positions [from, to) of each word's n-grams.

    The separators on both sides of a word count as its first and last character.
    """
    sums = prefix_hashes(piece.folded)
    at = np.arange(len(piece.folded))
    for n in GRAM_LENGTHS:
        if len(at) >= n:
            buckets = (span_hashes(sums, at[:1 - n], at[n - 1:] + 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            first = np.minimum(piece.start - 1, len(buckets))
            yield buckets, first, np.maximum(piece.end + 2 - n, first)


@dataclass
class ToxicityModel:
    """``gram_scores``: softmax input of each n-gram bucket; a passage's is their mean plus ``bias``."""

    gram_scores: np.ndarray
    bias: float

    def passages(self, piece: Words) -> tuple[np.ndarray, np.ndarray]:
        """Softmax input of the passage that begins at each word, and each row's first word."""
        total, count = np.zeros(len(piece.start) + 1), np.zeros(len(piece.start) + 1)
        for buckets, a, b in _grams(piece):
            running = np.r_[0.0, np.cumsum(self.gram_scores[buckets], dtype=np.float64)]
            total[1:] += running[b] - running[a]
            count[1:] += b - a
        total, count, bounds = np.cumsum(total), np.cumsum(count), piece.row_bounds()
        last = np.repeat(bounds[1:], np.diff(bounds))
        # A row's last passages are as long as the others: they begin earlier.
        first = np.maximum(np.minimum(np.arange(len(last)), last - PASSAGE_WORDS), np.repeat(bounds[:-1], np.diff(bounds)))
        end = np.minimum(first + PASSAGE_WORDS, last)
        return (total[end] - total[first]) / np.maximum(count[end] - count[first], 1) + self.bias, bounds

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text; that of a text without words is 0."""
        scores = np.zeros(len(texts))
        for piece in pieces(texts, word_bytes()):
            values, bounds = self.passages(piece)
            filled = np.flatnonzero(np.diff(bounds))
            if filled.size:
                top = np.maximum.reduceat(values, bounds[:-1][filled])
                scores[piece.first + filled] = 1 / (1 + np.exp(-top))
        return scores

    def telling_stretches(self, texts: pa.Array) -> list[str]:
        """Of each text the stretches that look most toxic, in the order of the text, as many as training takes."""
        told = [""] * len(texts)
        for piece in pieces(texts, word_bytes()):
            values, bounds = self.passages(piece)
            for row in np.flatnonzero(np.diff(bounds)):
                first = np.arange(bounds[row], bounds[row + 1], STRETCH_WORDS)
                last = np.minimum(first + STRETCH_WORDS, bounds[row + 1]) - 1
                order = np.argsort(-np.maximum.reduceat(values[:bounds[row + 1]], first), kind="stable")
                size = np.cumsum((piece.end[last] - piece.start[first])[order])
                chosen = np.sort(order[:max(1, int(np.searchsorted(size, TRAIN_CHARS, side="right")))])
                said = [piece.folded[piece.start[first[i]]:piece.end[last[i]]].tobytes() for i in chosen]
                told[piece.first + row] = b" ".join(said).replace(b"\0", b" ").decode("utf-8", "replace")[:2 * TRAIN_CHARS]
        return told


class _TrainingText:
    """N-gram buckets of all words of the labelled texts, and the passages that begin at each word."""

    def __init__(self, texts: pa.Array):
        buckets, sizes, words = [], [], []
        for piece in pieces(texts, word_bytes(), 1 << 16):
            grams = list(_grams(piece))
            own = np.repeat(np.arange(len(piece.start)), sum(b - a for _, a, b in grams)) if grams else np.zeros(0, int)
            spread = [(g[expand(a, b - a)], np.repeat(np.arange(len(a)), b - a)) for g, a, b in grams]
            order = np.argsort(np.concatenate([w for _, w in spread]), kind="stable") if spread else []
            buckets.append(np.concatenate([g for g, _ in spread])[order] if spread else np.zeros(0, np.int32))
            sizes.append(np.bincount(own, minlength=len(piece.start)))
            words.append(np.diff(piece.row_bounds()))
        self.buckets = np.concatenate(buckets)
        word_start = np.r_[0, np.cumsum(np.concatenate(sizes))]
        bounds = np.r_[0, np.cumsum(np.concatenate(words))]
        # One passage for each word that has enough words after it, and at least one for each text.
        count = np.maximum(np.diff(bounds) - PASSAGE_WORDS + 1, np.minimum(np.diff(bounds), 1))
        first = expand(bounds[:-1], count)
        self.start = word_start[first]
        self.end = word_start[np.minimum(first + PASSAGE_WORDS, np.repeat(bounds[1:], count))]
        self.bounds = np.r_[0, np.cumsum(count)]

    def means(self, gram_scores: np.ndarray) -> np.ndarray:
        """Mean score of the n-grams of each passage, a few texts at a time."""
        means = np.zeros(len(self.start))
        for first in range(0, len(self.bounds) - 1, 32):
            a, b = self.bounds[first], self.bounds[min(first + 32, len(self.bounds) - 1)]
            if a < b:
                start, end = self.start[a:b] - self.start[a], self.end[a:b] - self.start[a]
                running = np.r_[0.0, np.cumsum(gram_scores[self.buckets[self.start[a]:self.end[b - 1]]], dtype=np.float64)]
                means[a:b] = (running[end] - running[start]) / np.maximum(end - start, 1)
        return means

    def text_counts(self, texts: np.ndarray) -> np.ndarray:
        """In how many of ``texts`` each bucket occurs."""
        counts = np.zeros(1 << BUCKET_BITS)
        for i in texts:
            a, b = self.bounds[i], self.bounds[i + 1]
            if a < b:
                counts[np.unique(self.buckets[self.start[a]:self.end[b - 1]])] += 1
        return counts


def expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run of ``count``, one run after the other."""
    return np.repeat(first - np.r_[0, np.cumsum(count)[:-1]].astype(np.int64), count) + np.arange(count.sum())


def _choose(scores: np.ndarray, toxic: bool, settled: bool, rng: np.random.Generator) -> list[int]:
    """Passages of one text to learn from: the most toxic ones, more of a longer clean text, and two others of it."""
    order = np.argsort(-scores)
    if not toxic:
        return [*order[:max(8, len(scores) // 30)], *rng.integers(0, len(scores), 2)]
    chosen = [order[0]]
    for i in order[1:40] if settled else []:
        if scores[i] > 2 and len(chosen) < 5 and min(abs(i - j) for j in chosen) >= PASSAGE_WORDS:
            chosen.append(i)
    return chosen


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 6, epochs: int = 3, seed: int = 0) -> ToxicityModel:
    """Learn from whole texts, of which only some passages are toxic.

    Every round picks the passages that look most toxic so far, in toxic texts as examples
    and in clean ones as counterexamples, and goes on training vectors and softmax on them.
    The first picks go by how much more often an n-gram occurs in toxic texts.
    """
    rng = np.random.default_rng(seed)
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 20.0 if n_toxic else -20.0)
    data = _TrainingText(texts)
    seen = [data.text_counts(np.flatnonzero(toxic == t)) for t in (False, True)]
    scores = np.log((seen[1] + 2) / (n_toxic + 4)) - np.log((seen[0] * n_toxic / n_clean + 2) / (n_toxic + 4))
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias, moved = np.zeros(2, np.float32), np.full(1 << BUCKET_BITS, 0.01, np.float32)
    for turn in range(rounds):
        means = data.means(scores) + float(bias[1] - bias[0])
        picks = [(a + i, int(t)) for a, b, t in zip(data.bounds[:-1], data.bounds[1:], toxic, strict=True) if a < b
                 for i in _choose(means[a:b], t, turn > 2, rng)]
        chosen, label = np.array(picks).T
        importance = np.where(label == 1, np.sqrt((label == 0).sum() / max(1, (label == 1).sum())), 1.0)
        for _ in range(epochs):
            order = rng.permutation(len(chosen))
            for batch in np.array_split(order, max(1, len(order) // 128)):
                first = data.start[chosen[batch]]
                count = np.maximum(data.end[chosen[batch]] - first, 1)
                grams = data.buckets[expand(first, count)]
                bag = np.add.reduceat(vectors[grams], np.r_[0, np.cumsum(count)[:-1]]) / count[:, None]
                inputs = bag @ weights + bias
                slope = np.exp(inputs - inputs.max(axis=1, keepdims=True))
                slope /= slope.sum(axis=1, keepdims=True)
                slope[np.arange(len(batch)), label[batch]] -= 1
                slope *= importance[batch, None]
                touched, place = np.unique(grams, return_inverse=True)
                step = np.zeros((len(touched), DIMENSIONS))
                np.add.at(step, place, np.repeat(slope @ weights.T / count[:, None], count, axis=0))
                moved[touched] += (step ** 2).sum(axis=1)
                vectors[touched] -= 0.5 * step / np.sqrt(moved[touched])[:, None]
                weights -= 0.02 * (bag.T @ slope)
                bias -= 0.02 * slope.sum(axis=0)
        scores = vectors @ (weights[:, 1] - weights[:, 0])
    return ToxicityModel(scores.astype(np.float32), float(bias[1] - bias[0]))


def train_on(documents: DataFrame, labels: DataFrame, seed: int = 0) -> ToxicityModel:
    """Train on a bounded sample of ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic).

    The sample has the TRAIN_TEXTS labels of each kind that come first by a hash of the doc_id,
    without those whose text is null or missing. Texts of any length serve: a first model learns
    from the shorter ones and picks, in Spark tasks, the stretches of the longer ones that look most toxic;
    with these the model is trained again. Without texts of both kinds, the model gives the same
    score to all.
    """
    first = [first_by_hash(labels.where(F.col("toxic") == label), ["doc_id"], TRAIN_TEXTS) for label in (0, 1)]
    chosen = F.broadcast(first[0].unionByName(first[1]).select("doc_id", "toxic"))
    labelled = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")
    is_long = F.char_length("text") > TRAIN_CHARS

    def learn(rows: list) -> ToxicityModel:
        rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
        return train(pa.array([r["text"] for r in rows], pa.string()), np.array([r["toxic"] == 1 for r in rows], bool), seed=seed)

    short = labelled.where(~is_long).collect()
    model = learn(short)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.telling_stretches(batch.column(1)), pa.string()), batch.column(2)],
                                             batch.schema.names)

    long = labelled.where(is_long).mapInArrow(pick, labelled.schema).collect()
    return learn(short + long) if long else model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a ``toxicity`` from 0 to 1 for the whole ``text``.

    Texts without words, null ones included, get 0. An input column ``toxicity`` is replaced.
    """
    rows = documents.drop("toxicity")
    at = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(at)))],
                                             [*batch.schema.names, "toxicity"])

    return rows.mapInArrow(score, rows.withColumn("toxicity", F.lit(0.0)).schema)
