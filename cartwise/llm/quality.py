"""Score the quality of texts with a convolutional network over bytes.

Filters of ``width`` bytes slide over the whole text. The text is covered by
chunks that overlap by the width of a filter, each filter's strongest response
is kept for every chunk, and a document is judged by the mean and the maximum of
these over all its chunks. Repeated or damaged text is told as much by what its
chunks lack as by what they hold. Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import carried, text_or_empty, unpacked, utf8

CHUNK = 256
BLOCK = 1024  # chunks that are looked at together


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (width, 256, filters): the weight of each byte at each place; an even width
    bias: np.ndarray
    weights: np.ndarray  # of the means, then of the maxima
    offset: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text; a text without bytes is
        judged by the offset alone."""
        pairs = self.pairs()
        starts, owners = place_chunks(offsets)
        ends, width = offsets[1:][owners], len(self.filters)
        best = np.concatenate([self.respond(read_chunks(data, starts[at:at + BLOCK], ends[at:at + BLOCK], width), pairs)
                               for at in range(0, len(starts), BLOCK)]
                              or [np.zeros((0, len(self.bias)), np.float32)])
        return self.judge(pool(best, owners, len(offsets) - 1))

    def judge(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))

    def pairs(self) -> np.ndarray:
        """Weights for two bytes at once, which halves the lookups."""
        even, odd = self.filters[::2], self.filters[1::2]
        return (odd[:, :, None] + even[:, None, :]).reshape(len(even), 65536, -1)

    def respond(self, chunks: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each chunk."""
        both = chunks[:, :-1].astype(np.int32) + (chunks[:, 1:].astype(np.int32) << 8)
        total = pairs[0][both[:, :CHUNK]]
        for n in range(1, len(pairs)):
            total += pairs[n][both[:, 2 * n:2 * n + CHUNK]]
        return np.maximum(total.max(axis=1) + self.bias, 0)


def place_chunks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of all texts start, and the text that each belongs to."""
    counts = -(-np.diff(offsets) // CHUNK)
    owners = np.repeat(np.arange(len(counts)), counts)
    return offsets[:-1][owners] + CHUNK * (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)), owners


def read_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Chunks of texts that end at ``ends``, each with the first bytes of the next
    one. Places past the end of a text hold zeros, and a zero in a text counts as
    a space."""
    at = starts[:, None] + np.arange(CHUNK + width - 1)
    inside = at < ends[:, None]
    chunks = data[np.where(inside, at, 0)] if len(data) else np.zeros(at.shape, np.uint8)
    return np.where(inside, np.where(chunks == 0, 32, chunks), 0).astype(np.uint8)


def pool(best: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Mean and maximum over the chunks of each text."""
    out = np.zeros((texts, 2 * best.shape[1]), np.float32)
    if len(owners):
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sizes = np.diff([*starts, len(owners)])
        out[owners[starts]] = np.hstack([np.add.reduceat(best, starts) / sizes[:, None],
                                         np.maximum.reduceat(best, starts)])
    return out


def train(texts: list[bytes], labels: np.ndarray, filters: int = 24, width: int = 6, epochs: int = 12,
          batch: int = 32, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit filters and weights together by Adam on the logistic loss. Only the
    place of a filter's strongest response in a chunk takes part in a step."""
    chance = np.random.default_rng(seed)
    network = ByteNetwork(chance.normal(0, 0.3, (width, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                          chance.normal(0, 0.1, 2 * filters).astype(np.float32), 0.0)
    values = [network.filters, network.bias, network.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for epoch in range(epochs):
        order = chance.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            data = np.frombuffer(b"".join(texts[i] for i in chosen), np.uint8)
            offsets = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
            starts, owners = place_chunks(offsets)
            chunks = read_chunks(data, starts, offsets[1:][owners], width)
            step += 1
            slopes = _slopes(network, chunks, owners, labels[chosen])
            speed = rate * (1 - epoch / epochs)
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            network.offset = float(values[3][0])
    return network


def _slopes(network: ByteNetwork, chunks: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    width, count = len(network.filters), len(network.bias)
    total = network.filters[0][chunks[:, :CHUNK]]
    for n in range(1, width):
        total += network.filters[n][chunks[:, n:n + CHUNK]]
    places = total.argmax(axis=1)
    best = np.maximum(np.take_along_axis(total, places[:, None], 1)[:, 0] + network.bias, 0)
    pooled = pool(best, owners, len(labels))
    error = (network.judge(pooled) - labels) / len(labels)

    sizes = np.maximum(np.bincount(owners, minlength=len(labels)), 1)
    back = error[:, None] * network.weights
    slope = back[owners, :count] / sizes[owners][:, None] + back[owners, count:] * (best == pooled[owners, count:])
    slope *= best > 0
    rows, columns = np.arange(len(chunks))[:, None], np.arange(count)
    filters = np.stack([
        np.bincount((chunks[rows, places + n].astype(np.int64) * count + columns).ravel(), slope.ravel(), 256 * count)
        .reshape(256, count) for n in range(width)])
    return [filters.astype(np.float32), slope.sum(axis=0), error @ pooled, np.array([error.sum()])]


def fit_quality(labelled: DataFrame, rows: int = 3000, longest: int = 16384) -> ByteNetwork:
    """Train on about ``rows`` labelled documents (doc_id, text, quality), taken
    by a hash of the id, whole, from texts of at most ``longest`` characters. Rows
    without a label are left out; without any label every text scores one half."""
    usable = labelled.where(F.col("quality").isNotNull() & (F.length(text_or_empty()) <= longest))
    found = usable.count()
    share = min(1.0, rows / max(found, 1))
    sample = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
              .select("doc_id", text_or_empty().alias("text"), F.col("quality").cast("double"))
              .orderBy("doc_id", "text").toArrow())
    if not sample.num_rows:
        return ByteNetwork(np.zeros((2, 256, 1), np.float32), np.zeros(1, np.float32), np.zeros(2, np.float32), 0.0)
    return train([text.encode() for text in sample["text"].to_pylist()], sample["quality"].to_numpy())


def score_quality(docs: DataFrame, network: ByteNetwork, carry: list[str] | None = None) -> DataFrame:
    """Return the columns ``carry`` (all by default) of ``docs`` and
    ``quality_score``, which replaces a column of that name. A null text counts as empty."""
    names = docs.columns if carry is None else carry

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                scores = network.score(*utf8(part.column("scored_text")))
                yield pa.RecordBatch.from_arrays([part.column("carried"), pa.array(scores, pa.float64())],
                                                 ["carried", "quality_score"])

    texts = docs.select(carried(names), text_or_empty().alias("scored_text"))
    scored = texts.mapInArrow(score, T.StructType([texts.schema["carried"], T.StructField("quality_score", T.DoubleType())]))
    return unpacked(scored, names, quality_score=F.col("quality_score"))
