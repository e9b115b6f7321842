"""Token ids of whole texts, encoded word by word.

The tokenizers in use never join characters across a space that a word follows, around a
single line end, or between a letter and a punctuation mark after it, so a text's ids are
those of its parts in a row. Each distinct part is encoded once and remembered; natural
text repeats most of them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tessera.llm.textbatch import lower_ascii, utf8

#: Words remembered by a worker at most (about 150 bytes each); then it starts afresh.
REMEMBERED = 1_000_000
#: First bytes of white space in UTF-8. A space before one of them is no boundary.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.isin(np.arange(256), [ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_MARK = np.isin(np.arange(256), [ord(c) for c in ',.!?;:|*$#&%()"'])


def part_begins(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a part begins at each byte. Only sure boundaries count, as a longer part
    has the same ids."""
    letter = _LETTER[data]
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    letter[latin] = (data[latin] != 0x97) & (data[latin] != 0xB7)  # the signs for times and divided by
    visible = letter | (data > 32) & (data < 127)
    begins = np.zeros(len(data) + 1, bool)
    begins[: len(data) - 1] = (data[:-1] == 32) & ~WHITE[data[1:]]
    begins[1 : len(data)] |= letter[:-1] & _MARK[data[1:]]
    # The last byte of a text has no successor in it.
    begins[bounds[1:][bounds[1:] > 0] - 1] &= data[bounds[1:][bounds[1:] > 0] - 1] != 32
    line = np.flatnonzero((data[1:-1] == 10) & visible[:-2] & ~WHITE[data[2:]]) + 1
    line = line[~np.isin(line + 1, bounds)]
    begins[line] = begins[line + 1] = True
    begins[bounds] = True
    return begins[:-1]


class KnownWords:
    """Ids of words, with the ids of all words in one array."""

    def __init__(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def add(self, words: list[str], lists: list[Sequence[int]]) -> None:
        """Remember words that are not known yet, each once."""
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        at, used = len(self.slots), int(self.ends[len(self.slots)])
        ends = used + np.cumsum(sizes)
        while at + len(words) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while used + sizes.sum() > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[at + 1 : at + 1 + len(words)] = ends
        self.ids[used : used + sizes.sum()] = np.fromiter((i for x in lists for i in x), np.uint32, int(sizes.sum()))
        self.slots.update(zip(words, range(at, at + len(words)), strict=True))

    def spell(self, coded: pa.DictionaryArray, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a row of words, and how many ids come before each word (with one
        more entry at the end)."""
        slot = np.fromiter((self.slots[w] for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        sizes = self.ends[slot + 1] - self.ends[slot]
        ends = np.append(0, np.cumsum(sizes))
        return self.ids[np.repeat(self.ends[slot] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def words_at(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Cut bytes into words before every true entry of ``begins``: where they start, and
    the words with their distinct values."""
    starts = np.flatnonzero(begins)
    offsets = pa.py_buffer(np.append(starts, len(data)))
    words = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(np.ascontiguousarray(data)))
    return starts, words.dictionary_encode()


class WordEncoder:
    """Ids of texts by a tokenizer of the tokenizers library, given as its JSON text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        #: Tokens that stand for themselves wherever a text has them as they are written.
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = KnownWords()
        #: The tokenizer itself ignores case, so words that differ in it share an entry.
        self.folds = '"Lowercase"' in definition

    def _added_spans(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Starts and ends of the added tokens in the texts."""
        text, spans, at = data.tobytes(), [], 0
        places = {token: text.find(token) for token in self.added}
        while places := {token: start for token, start in places.items() if start >= 0}:
            token = min(places, key=lambda t: (places[t], -len(t)))
            at = places[token] + 1
            if np.searchsorted(bounds, at) == np.searchsorted(bounds, at + len(token) - 1):
                spans.append((at - 1, at - 1 + len(token)))
                at = spans[-1][1]
            places = {t: start if start >= at else text.find(t, at) for t, start in places.items()}
        return np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids begin and end."""
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        added = self._added_spans(data, bounds)
        if self.folds:
            data = lower_ascii(data)
        # What lies between added tokens is encoded like a text of its own.
        begins = part_begins(data, np.union1d(bounds, added) if len(added) else bounds)
        for start, end in added:
            begins[start + 1 : end] = False
        starts, coded = words_at(data, begins)
        distinct = coded.dictionary.to_pylist()
        if len(self.known.slots) > REMEMBERED:
            self.known = KnownWords()
        if new := [w for w in distinct if w not in self.known.slots]:
            self.known.add(new, [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)])
        ids, ends = self.known.spell(coded, distinct)
        return ids, ends[np.searchsorted(starts, bounds)]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder_source(spark: SparkSession, path: str) -> Callable[[], WordEncoder]:
    """A function for use in tasks that gives the encoder of the tokenizer file at
    ``path``. The driver reads the file; workers keep the encoder from task to task."""
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def get() -> WordEncoder:
        definition = shared.value
        key = hash(definition)
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = WordEncoder(definition)
        return _ENCODERS[key]

    return get


def per_text(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> Iterator[np.ndarray]:
    """Each text's ids as little-endian 32-bit integers, with ``end_id`` at the end."""
    for a, z in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.empty(z - a + 1, "<u4")
        own[:-1] = ids[a:z]
        own[-1] = end_id
        yield own
