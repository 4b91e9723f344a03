"""Quality of documents from a linear-chain conditional random field over their lines.

Every line is good or bad. Its features describe the characters and words of the line itself
and of its neighbours, and the chain makes adjacent lines agree unless they differ clearly. The
field is trained on a bounded sample of labelled documents, whose lines all take the document's
label. A document's quality is the mean probability that its lines are good, weighted by length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.rows import add_columns
from churnforge.llm.textbuffers import Words

SAMPLE_DOCUMENTS = 2_000
STEPS = 120
RIDGE = 1e-3

_UPPER, _DIGIT, _SYMBOL, _STRONG, _LETTER = (np.zeros(256, np.int32) for _ in range(5))
_UPPER[65:91] = _DIGIT[48:58] = 1
_SYMBOL[[ord(c) for c in "#*$%&|<>@^~=+_{}[]\\/"]] = 1
_STRONG[[ord(c) for c in "!?"]] = 1
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all lines that have a word: features with those of the lines before and after, the
    number of characters in words, and where each text's lines begin."""
    words = Words(data, offsets)
    breaks = np.cumsum(data == 10)
    place, owner = breaks[words.start], words.owners()
    first = np.ones(len(place), bool)
    first[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    head = np.flatnonzero(first)
    if not len(head):
        return np.zeros((0, 28), np.float32), np.zeros(0), np.zeros(len(offsets), np.int64)
    tail = np.append(head[1:], len(place))
    start, end, n = words.start[head], words.end[tail - 1], tail - head

    def count(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks[data])))
        return total[end] - total[start]

    def per_line(of_words: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of_words.astype(np.int64), head)

    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & ~first[1:]
    size = per_line(words.end - words.start)
    own = np.stack([
        np.log1p(n) / 4, np.sqrt(count(_UPPER) / size), np.sqrt(count(_DIGIT) / size), np.sqrt(count(_SYMBOL) / size),
        np.sqrt(count(_STRONG) / size), np.sqrt(per_line(letters[words.end] == letters[words.start]) / n),
        np.sqrt(per_line(again) / n), np.minimum(size / n, 20) / 10, count(_UPPER) > 0.5 * count(_LETTER)], axis=1).astype(np.float32)
    bounds = np.searchsorted(head, words.bounds)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = after[bounds[1:][filled] - 1] = 0
    return np.concatenate((own, before, after, np.ones((len(own), 1), np.float32)), axis=1), size.astype(float), bounds


class LineField:
    """The field's weights: ``unary`` scores a good line by its features, ``change`` is the
    2 x 2 matrix of scores for (line before, line) with 0 bad and 1 good; ``slope`` and ``shift``
    turn a document's mean probability, as log-odds, into that of a good document."""

    def __init__(self, features: int = 28):
        self.unary, self.change = np.zeros(features), np.zeros((2, 2))
        self.slope, self.shift, self.empty = 1.0, 0.0, 0.5

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability to be good, and the expected number of each change, by
        forward and backward passes over all documents side by side."""
        score = np.clip(features @ self.unary, -30, 30)
        local = np.stack([np.ones(len(score)), np.exp(score)], axis=1)
        step = np.exp(self.change)
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = bounds[:-1][order], sizes[order]
        forward, backward = local / local.sum(axis=1, keepdims=True), np.full_like(local, 0.5)
        running = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
        for t in range(1, len(running)):
            at = begin[: running[t]] + t
            now = (forward[at - 1] @ step) * local[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(running) - 1, 0, -1):
            at = begin[: running[t]] + t
            now = (backward[at] * local[at]) @ step.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        good = both[:, 1] / both.sum(axis=1)
        inner = np.ones(len(score), bool)
        inner[begin[sizes > 0]] = False
        at = np.flatnonzero(inner)
        pairs = forward[at - 1][:, :, None] * step * (local[at] * backward[at])[:, None, :]
        return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def fit(self, features: np.ndarray, weights: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> LineField:
        """Maximise the likelihood of the documents' labels on all their lines."""
        sizes = np.diff(bounds)
        truth = np.repeat(good.astype(float), sizes)
        stays = np.maximum(sizes - 1, 0)
        seen = np.diag([stays[~good].sum(), stays[good].sum()]).astype(float)
        theta = np.zeros(len(self.unary) + 4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for k in range(1, STEPS + 1):
            self.unary, self.change = theta[:-4], theta[-4:].reshape(2, 2)
            marginal, changes = self.marginals(features, bounds)
            slope = np.concatenate((features.T @ (truth - marginal), (seen - changes).ravel())) / len(truth) - RIDGE * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta = theta + 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        self.unary, self.change = theta[:-4], theta[-4:].reshape(2, 2)
        self.empty = float((good.sum() + 1) / (len(good) + 2))
        filled = sizes > 0
        odds = self._odds(features, weights, bounds)[filled]
        for _ in range(30):  # Newton steps of a logistic regression on the documents' log-odds
            p = 1 / (1 + np.exp(-np.clip(self.slope * odds + self.shift, -30, 30)))
            x, w = np.stack([odds, np.ones_like(odds)]), p * (1 - p) + 1e-6
            step = np.linalg.solve((x * w) @ x.T + np.eye(2), x @ (good[filled] - p) - [self.slope - 1, self.shift])
            self.slope, self.shift = self.slope + step[0], self.shift + step[1]
        return self

    def _odds(self, features: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        good, _ = self.marginals(features, bounds)
        total, length = (np.concatenate(([0], np.cumsum(x)))[bounds] for x in (good * weights, weights))
        share = np.diff(total) / np.maximum(np.diff(length), 1)
        share = np.clip(share, 0.01, 0.99)
        return np.log(share / (1 - share))

    def score(self, features: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each document's probability to be good; without lines, the share of good ones."""
        odds = self.slope * self._odds(features, weights, bounds) + self.shift
        return np.where(np.diff(bounds) > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), self.empty)


def train_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit the field on up to ``sample`` of the labelled documents (columns doc_id, quality),
    chosen by a hash of their id. Without both labels there is nothing to learn and every
    document scores the share of good ones."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        features, weights, bounds = line_features(data, offsets)
        features = features.astype("<f4")
        return [pa.array([features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                pa.array([weights[a:b].astype("<f4").tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())]

    found = add_columns(texts, "features binary, weights binary", compute).select("doc_id", "quality", "features", "weights")
    found = found.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    field = LineField()
    good = np.array(found["quality"].to_pylist(), bool)
    if not len(good):
        return field
    weights = [np.frombuffer(w, "<f4") for w in found["weights"].to_pylist()]
    features = np.frombuffer(b"".join(found["features"].to_pylist()), "<f4").reshape(-1, len(field.unary))
    if good.all() or not good.any() or not len(features):
        field.empty, field.slope = float((good.sum() + 1) / (len(good) + 2)), 0.0
        field.shift = float(np.log(field.empty / (1 - field.empty)))
        return field
    bounds = np.concatenate(([0], np.cumsum([len(w) for w in weights])))
    return field.fit(features, np.concatenate(weights), bounds, good)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that the whole text is of good quality.

    ``docs`` needs doc_id and text; only the text enters the score. ``labels`` needs doc_id and
    quality (1 good, 0 bad); other values are ignored. Lines without words don't count. Null,
    empty and blank texts score the share of good documents in the sample. Equal texts score
    alike; an existing column ``score`` is replaced; an empty table gives no rows.
    """
    field = docs.sparkSession.sparkContext.broadcast(train_field(docs, labels, sample))

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array(field.value.score(*line_features(data, offsets)))]

    return add_columns(docs, "score double", compute)
