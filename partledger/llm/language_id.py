"""Name the language of texts with a small convolutional network over bytes.

Windows of fixed length go through filters of several widths; each filter's strongest
response in the window is a feature, and a softmax over the features gives the language.
A text is the average of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.llm.sampling import first_by_hash
from partledger.llm.text_arrays import text_buffer

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW_BYTES = 256
#: Labelled texts that the network learns from at most, and windows taken from each.
TRAIN_TEXTS = 3000
TRAIN_WINDOWS = 2
#: Windows that go through the filters at a time.
BATCH = 256
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Table from byte to symbol: letters in lower case, bytes beyond ASCII, and 1 for all else; 0 pads."""
    table = np.ones(256, np.uint8)
    table[128:] = np.arange(128, 256)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


SYMBOLS = _symbols()


@dataclass
class ByteNetwork:
    """``filters``: for each width, weights by offset, symbol and filter."""

    languages: list[str]
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        # The response to two neighbouring symbols in one look-up; a filter is a sum of such pairs.
        self._pairs = [[(j, (f[j][:, None] + f[j + 1][None]).reshape(1 << 16, -1) if j + 1 < len(f) else f[j])
                        for j in range(0, len(f), 2)] for f in self.filters]

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each window."""
        pairs = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        found = []
        for width, parts in zip(WIDTHS, self._pairs, strict=True):
            n = windows.shape[1] - width + 1
            total = None
            for j, table in parts:
                part = np.take(table, (pairs if len(table) > 256 else windows)[:, j:j + n], axis=0)
                total = part if total is None else np.add(total, part, out=total)
            found.append(total.max(axis=1))
        return np.maximum(np.concatenate(found, axis=1) + self.filter_bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.features(windows) @ self.weights + self.bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text; windows count by their length."""
        data, offsets = text_buffer(texts)
        sizes = np.diff(offsets)
        total = np.zeros((len(texts), len(self.languages)))
        count = -(-sizes // WINDOW_BYTES)
        row = np.repeat(np.arange(len(texts)), count)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW_BYTES + offsets[row]
        length = np.minimum(offsets[row + 1] - start, WINDOW_BYTES)
        for a in range(0, len(row), BATCH):
            batch = np.zeros((min(BATCH, len(row) - a), WINDOW_BYTES), np.uint8)
            for line, begin, size in zip(batch, start[a:a + BATCH], length[a:a + BATCH], strict=False):
                line[:size] = SYMBOLS[data[begin:begin + size]]
            np.add.at(total, row[a:a + BATCH], self.probabilities(batch) * length[a:a + BATCH, None])
        return total / np.maximum(sizes, 1)[:, None]


def softmax(inputs: np.ndarray) -> np.ndarray:
    raised = np.exp(inputs - inputs.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(texts: list[bytes], languages: list[str], epochs: int = 8, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Train on windows of text; every other window is cut short, as short texts are."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows = np.zeros((len(texts), WINDOW_BYTES), np.uint8)
    for i, text in enumerate(texts):
        size = min(len(text), WINDOW_BYTES if i % 2 else int(rng.integers(12, WINDOW_BYTES)))
        windows[i, :size] = SYMBOLS[np.frombuffer(text, np.uint8)[:size]]
    label = np.searchsorted(names, languages)
    n_features = FILTERS * len(WIDTHS)
    state = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    state += [np.zeros(n_features, np.float32), rng.normal(0, 0.1, (n_features, len(names))).astype(np.float32),
              np.zeros(len(names), np.float32)]
    for filters in state[:len(WIDTHS)]:
        filters[:, 0] = 0
    mean, spread, step = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state], 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            x = windows[batch]
            slopes = [np.zeros_like(s) for s in state]
            top, place = [], []
            for width, filters in zip(WIDTHS, state, strict=False):
                n = WINDOW_BYTES - width + 1
                response = sum(filters[j][x[:, j:j + n]] for j in range(width))
                place.append(response.argmax(axis=1))
                top.append(np.take_along_axis(response, place[-1][:, None], axis=1)[:, 0])
            features = np.maximum(np.concatenate(top, axis=1) + state[-3], 0)
            slope = softmax(features @ state[-2] + state[-1])
            slope[np.arange(len(batch)), label[batch]] -= 1
            slope /= len(batch)
            back = (slope @ state[-2].T) * (features > 0)
            slopes[-1], slopes[-2], slopes[-3] = slope.sum(axis=0), features.T @ slope, back.sum(axis=0)
            for k, width in enumerate(WIDTHS):
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    symbol = np.take_along_axis(x, place[k] + j, axis=1)
                    np.add.at(slopes[k][j], (symbol, np.arange(FILTERS)[None]), own)
                slopes[k][:, 0] = 0
            step += 1
            for s, g, m, v in zip(state, slopes, mean, spread, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                s -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(names, state[:len(WIDTHS)], *state[-3:])


def train_on(labelled: DataFrame, seed: int = 0) -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang); None if no row has a language and a text.

    The sample has the TRAIN_TEXTS documents that come first by a hash of the doc_id, with
    TRAIN_WINDOWS windows of each, taken from anywhere in the text.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.char_length("text") > 0))
    room = F.greatest(F.char_length("text") - WINDOW_BYTES // 2, F.lit(1))
    excerpts = [F.substr("text", F.pmod(F.xxhash64("doc_id", F.lit(i)), room).cast("int") + 1, F.lit(WINDOW_BYTES))
                for i in range(TRAIN_WINDOWS)]
    rows = first_by_hash(usable.select("doc_id", "lang", F.array(*excerpts).alias("excerpts")), ["doc_id"], TRAIN_TEXTS).collect()
    chosen = sorted((str(r["doc_id"]), r["lang"], e) for r in rows for e in r["excerpts"])
    return train([e.encode() for *_, e in chosen], [lang for _, lang, _ in chosen], seed=seed) if chosen else None


def name_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for the whole text of every document.

    A text that is null or has no letter is ``und`` with score 0, and so are all without a network.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            known = np.array([network is not None and t.is_valid and any(map(str.isalpha, t.as_py())) for t in texts], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                found = network.score(texts)
                best = found.argmax(axis=1)
                names[known] = np.array(network.languages, object)[best[known]]
                scores[known] = np.clip(found.max(axis=1)[known], 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
