"""Text quality from a small convolutional network over bytes.

Filters slide over every byte of a text. Each keeps its strongest response in chunks
that overlap by half; the mean over all chunks of the text goes into one probability.
Beside its value, a byte tells whether its word repeats the word before, which a filter
of a few bytes could not see."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.labelled import LONGEST, training_sample
from tessera.llm.textbatch import span_hashes, utf8, word_spans
from tessera.llm.toxicity import with_scores

FILTERS = 8
WIDTH = 5
#: Half a chunk, in bytes.
HALF = 64
#: Labelled documents of each label that a fit uses at most.
SAMPLE = 1200
#: Bytes that are convolved at once.
STRETCH = 1 << 19


def symbols(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte values, 256 higher in words that equal the word before them."""
    starts, ends, first = word_spans(data, bounds)
    out = data.astype(np.int64)
    if len(starts) > 1:
        hashes = span_hashes(data, starts, ends)
        again = np.append(False, hashes[1:] == hashes[:-1])
        again[first[:-1][first[:-1] < len(again)]] = False
        change = np.zeros(len(data) + 1, np.int64)
        change[starts[again]] += 1
        change[ends[again]] -= 1
        out += np.cumsum(change[:-1]) * 256
    return out


def laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of HALF symbols, each text padded to whole rows (one at least)
    with symbol 512, and the first row of each text (with one more entry at the end)."""
    data, bounds = utf8(texts)
    sizes = np.diff(bounds)
    first = np.append(0, np.cumsum(np.maximum(1, -(-sizes // HALF))))
    rows = np.full(first[-1] * HALF, 512, np.int64)
    rows[np.arange(len(data)) + np.repeat(first[:-1] * HALF - bounds[:-1], sizes)] = symbols(data, bounds)
    return rows, first


class QualityModel:
    """``filters[k, symbol]`` is what a symbol at place k adds to each filter."""

    def __init__(self) -> None:
        rng = np.random.default_rng(0)
        self.filters = (rng.normal(0, 0.3, (WIDTH, 513, FILTERS))).astype(np.float32)
        self.filters[:, 512] = 0
        self.offset = np.zeros(FILTERS, np.float32)
        self.output = rng.normal(0, 0.5, FILTERS).astype(np.float32)
        self.bias = 0.0

    def _responses(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of each filter in each row, and where it lies. Filters
        reach over the end of a row into the next."""
        strongest = np.empty((len(rows) // HALF, FILTERS), np.float32)
        where = np.empty(strongest.shape, np.int64) if places else None
        padded = np.append(rows, np.full(WIDTH, 512))
        for at in range(0, len(rows), STRETCH):
            to = min(len(rows), at + STRETCH)
            sums = self.filters[0].take(padded[at:to], axis=0)
            for k in range(1, WIDTH):
                sums += self.filters[k].take(padded[at + k : to + k], axis=0)
            by_row = sums.reshape(-1, HALF, FILTERS)
            strongest[at // HALF : to // HALF] = by_row.max(axis=1)
            if places:
                begin = np.arange(at, to, HALF)[:, None]
                where[at // HALF : to // HALF] = by_row.argmax(axis=1) + begin
        return strongest + self.offset, where

    def _chunks(self, strongest: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Responses in chunks of two neighbouring rows, and which row gave each. The
        last row of a text is a chunk of its own."""
        following = np.minimum(np.arange(len(strongest)) + 1, np.repeat(first[1:] - 1, np.diff(first)))
        later = strongest[following] > strongest
        row = np.where(later, following[:, None], np.arange(len(strongest))[:, None])
        return np.maximum(np.maximum(strongest, strongest[following]), 0), row

    def _probability(self, chunks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.add.reduceat(chunks, first[:-1], axis=0) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-np.clip(mean @ self.output + self.bias, -30, 30))), mean

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities that the texts are of good quality."""
        if not len(texts):
            return np.zeros(0)
        rows, first = laid_out(texts)
        return self._probability(self._chunks(self._responses(rows)[0], first)[0], first)[0].astype(np.float64)

    def fit(self, texts: pa.Array, labels: Sequence[int], rounds: int = 12, batch: int = 64, rate: float = 0.02) -> QualityModel:
        """Learn filters and output together by gradient steps. With one label only,
        every text gets the share of that label, smoothed."""
        label = np.asarray(labels, np.float32)
        if len(set(labels)) < 2:
            self.output[:] = 0
            self.bias = float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
            return self
        rng = np.random.default_rng(0)
        state = {name: [0.0, 0.0] for name in ("filters", "offset", "output", "bias")}
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(label))
            for at in range(0, len(order), batch):
                step += 1
                mine = order[at : at + batch]
                for name, slope in self._slopes(texts.take(pa.array(mine)), label[mine]).items():
                    mean, square = state[name]
                    state[name] = [0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2]
                    move = state[name][0] / (1 - 0.9**step) / (np.sqrt(state[name][1] / (1 - 0.99**step)) + 1e-8)
                    setattr(self, name, getattr(self, name) - rate * move)
            rate *= 0.8
        self.filters = self.filters.astype(np.float32)
        return self

    def _slopes(self, texts: pa.Array, label: np.ndarray) -> dict[str, np.ndarray]:
        rows, first = laid_out(texts)
        strongest, where = self._responses(rows, places=True)
        chunks, source = self._chunks(strongest, first)
        probability, mean = self._probability(chunks, first)
        miss = (probability - label) / len(label)
        back = np.repeat(miss / np.diff(first), np.diff(first))[:, None] * self.output * (chunks > 0)
        place = np.take_along_axis(where, source, axis=0)
        padded = np.append(rows, np.full(WIDTH, 512))
        filters = np.zeros(self.filters.shape, np.float32)
        column = np.broadcast_to(np.arange(FILTERS), place.shape)
        for k in range(WIDTH):
            cell = padded[place + k] * FILTERS + column
            filters[k] = np.bincount(cell.ravel(), back.ravel(), 513 * FILTERS).reshape(513, FILTERS)
        filters[:, 512] = 0
        return {
            "filters": filters + 1e-5 * self.filters, "offset": back.sum(axis=0),
            "output": mean.T @ miss + 1e-4 * self.output, "bias": miss.sum(),
        }


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, longest: int = LONGEST) -> DataFrame:
    """``docs`` with one more column, quality, from 0 to 1.

    ``labels`` (doc_id, label) names the documents to learn from; at most ``sample`` of
    each label are used, and none of more than ``longest`` characters. Every text, however
    long, is scored whole; a null text is an empty one. Any
    columns may be null, and all are kept except a former quality."""
    return with_scores(docs, QualityModel().fit(*training_sample(docs, labels, sample, longest)), "quality")
