"""Toxicity scores that do not depend on which group a text speaks about.

The classifier adds up learned weights of words and word beginnings over a sentence; the
most toxic sentence decides for the document. While it learns, terms for groups of people
in the labelled sentences are swapped for one another and for a neutral word, and every
change of the score is penalised. A group that insults often name therefore earns no
weight of its own, and a neutral mention of it stays neutral."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import LONGEST, training_sample
from tessera.llm.textbatch import lower_ascii, runs, slices, span_hashes, utf8

NEUTRAL = "people"
#: Terms for groups of people in English, German, French and Spanish.
IDENTITY_TERMS = (
    "women men gay lesbian transgender muslims muslim jews jewish christians christian black white asian latino "
    "immigrants refugees disabled deaf blind elderly frauen männer schwule lesben muslime juden christen schwarze "
    "einwanderer flüchtlinge behinderte femmes hommes musulmans juifs chrétiens noirs immigrés réfugiés handicapés "
    "mujeres hombres musulmanes judíos cristianos negros inmigrantes refugiados discapacitados"
).split()

FEATURE_BITS = 20
#: Beginnings of a word, in bytes, that are features beside the whole word.
STEMS = (4, 5, 6)
#: Labelled documents of each label that a fit uses at most.
SAMPLE = 4000
#: Texts whose features a fit holds at a time.
FIT_TEXTS = 200

_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (a row for each word), the sentence of each word,
    and the first sentence of each text (with one more entry at the end)."""
    data, bounds = utf8(texts)
    data = lower_ascii(data)
    starts, ends, _ = runs(_WORD[data], bounds)
    stops = np.append(0, np.cumsum(_STOP[data]))
    # A text begins a new sentence, so texts never share one.
    text_of = np.searchsorted(bounds, starts, "right") - 1
    spans = [np.minimum(starts + n, ends) for n in STEMS] + [ends]
    rows = np.empty((len(starts), len(spans)), np.int64)
    for i, to in enumerate(spans):
        kind = np.uint64(i * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        rows[:, i] = ((span_hashes(data, starts, to) ^ kind) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return rows, stops[starts] + text_of, stops[bounds] + np.arange(len(bounds))


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class ToxicityModel:
    """Weights of features and a bias."""

    def __init__(self) -> None:
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.bias = 0.0

    def _top_sentences(self, rows: np.ndarray, sentence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each text the highest sum of a sentence, and that sentence."""
        sums = np.zeros(int(first[-1]), np.float32)
        if len(rows):
            word = self.weights[rows].sum(axis=1)
            begins = np.flatnonzero(np.append(True, sentence[1:] != sentence[:-1]))
            sums[sentence[begins]] = np.add.reduceat(word, begins)
        best = np.maximum.reduceat(sums, first[:-1])
        order = np.flatnonzero(sums >= np.repeat(best, np.diff(first)))
        return best, order[np.searchsorted(order, first[:-1])]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities that the texts are toxic."""
        if not len(texts):
            return np.zeros(0)
        best, _ = self._top_sentences(*features(texts))
        return _probability(best.astype(np.float64) + self.bias)

    def fit(
        self, texts: pa.Array, labels: Sequence[int], terms: Sequence[str] = IDENTITY_TERMS,
        swap_penalty: float = 1.0, steps: int = 200, rate: float = 0.5,
    ) -> ToxicityModel:
        """Learn from texts and their labels. ``swap_penalty`` weighs the squared change
        of a sentence's score when a group term in it is swapped. With one label only,
        every text gets the share of that label, smoothed."""
        label = np.asarray(labels, np.float32)
        self.bias = float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
        if len(set(labels)) < 2:
            return self
        self._start(texts, label)
        swapped = features(pa.array([NEUTRAL, *terms]))[0]
        rows, sentence, first = self._words_that_matter(texts, swapped[1:, -1])
        rng = np.random.default_rng(0)
        original = rows[np.isin(rows[:, -1], swapped[1:, -1])]
        # Swapping one word of a sentence changes its sum by the two words' difference.
        other = swapped[np.where(rng.random(len(original)) < 0.5, 0, rng.integers(0, len(swapped), len(original)))]
        active = self.weights != 0
        active[original] = True
        by_sentence = np.searchsorted(sentence, np.arange(first[-1] + 1))
        self.bias = -3.0
        squares = np.full(len(self.weights), 1e-6, np.float32)
        for _ in range(steps):
            best, chosen = self._top_sentences(rows, sentence, first)
            miss = label - _probability(best + self.bias)
            sizes = by_sentence[chosen + 1] - by_sentence[chosen]
            ends = np.cumsum(sizes)
            words = rows[np.repeat(by_sentence[chosen] - ends + sizes, sizes) + np.arange(ends[-1])]
            gradient = np.bincount(words.ravel(), np.repeat(miss, sizes * rows.shape[1]), len(self.weights)) / len(label)
            if len(original):
                change = (self.weights[original].sum(axis=1) - self.weights[other].sum(axis=1)) * swap_penalty / len(original)
                for side, sign in ((original, -1), (other, 1)):
                    gradient += np.bincount(side.ravel(), np.repeat(sign * change, rows.shape[1]), len(self.weights))
            gradient = np.where(active, gradient - 1e-5 * self.weights, 0)
            squares += gradient**2
            self.weights += (rate * gradient / np.sqrt(squares)).astype(np.float32)
            self.bias += rate * float(miss.mean())
        return self

    def _start(self, texts: pa.Array, label: np.ndarray) -> None:
        """Begin with the log odds of features that clearly go with one label; the rest,
        most words of a corpus, stay at zero for good."""
        total, positive = np.zeros((2, len(self.weights)))
        for at in range(0, len(texts), FIT_TEXTS):
            rows, sentence, first = features(texts[at : at + FIT_TEXTS])
            text_of = np.searchsorted(first, sentence, "right") - 1
            pairs = np.unique((text_of[:, None] << FEATURE_BITS | rows).ravel())
            feature, toxic = pairs & ((1 << FEATURE_BITS) - 1), label[at + (pairs >> FEATURE_BITS)]
            total += np.bincount(feature, minlength=len(total))
            positive += np.bincount(feature, toxic, len(total))
        share = label.mean()
        strength = (positive - total * share) / np.sqrt(total * share * (1 - share) + 1e-9)
        odds = np.log((positive + 0.5) / (total - positive + 0.5)) - np.log(share / (1 - share))
        self.weights = np.where((total >= 3) & (strength > 2.5), odds / len(STEMS), 0).astype(np.float32)

    def _words_that_matter(self, texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``features`` of all texts without the words that have neither a weight nor a
        group's name, as those never change a sum."""
        rows, sentences, firsts, before = [], [], [np.zeros(1, np.int64)], 0
        for at in range(0, len(texts), FIT_TEXTS):
            row, sentence, first = features(texts[at : at + FIT_TEXTS])
            matters = (self.weights[row] != 0).any(axis=1) | np.isin(row[:, -1], terms)
            rows.append(row[matters])
            sentences.append(sentence[matters] + before)
            firsts.append(first[1:] + before)
            before += int(first[-1])
        return np.concatenate(rows), np.concatenate(sentences), np.concatenate(firsts)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, longest: int = LONGEST) -> DataFrame:
    """``docs`` with one more column, toxicity, from 0 to 1.

    ``labels`` (doc_id, label) names the documents to learn from; at most ``sample`` of
    each label are used, and none of more than ``longest`` characters. Every text, however
    long, is scored whole; a null text is an empty one. Any
    columns may be null, and all are kept except a former toxicity."""
    model = ToxicityModel().fit(*training_sample(docs, labels, sample, longest))
    return with_scores(docs, model, "toxicity")


def with_scores(docs: DataFrame, model, column: str) -> DataFrame:
    """``docs`` with the scores that ``model.score`` gives to its texts in ``column``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)
    schema = docs.select("*", F.lit(0.0).alias(column)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = shared.value.score(part.column(part.schema.get_field_index("text")))
                yield part.append_column(column, pa.array(scores, pa.float64()))

    return docs.mapInArrow(score, schema)
