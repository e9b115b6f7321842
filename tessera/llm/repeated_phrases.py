"""Removal of repeated passages, word by word, with automata of recurring phrases.

Of every ``window`` words in a row one short phrase is chosen by its hash, the same one
wherever these words stand. Texts are dealt into shards, and each shard gets the chosen
phrases of its texts that recur anywhere in the corpus. It compiles them into an
Aho-Corasick automaton, in which a word is a pair of letters, and streams its texts through
it. Only windows around the occurrences can be repeats; they are compared across shards by
their hashes, and a window that stands elsewhere before goes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.textbatch import mix, slices, span_hashes, utf8, word_spans

#: Bytes of text that a shard should hold.
SHARD_BYTES = 8 << 20
#: Words in a phrase.
PHRASE = 8
#: A word is written as so many letters of so many bits each. Few different letters keep the
#: automaton's steps short; words that are written alike only add candidates.
LETTERS, LETTER_BITS = 2, 6
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` word hashes in a row, wherever they stand."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    found = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        found = found * _BASE + words[i : len(found) + i]
    return mix(found)


def _within(doc: np.ndarray, size: int) -> np.ndarray:
    """For each start whether ``size`` words from there on belong to one text."""
    return doc[: max(0, len(doc) - size + 1)] == doc[size - 1 :] if len(doc) >= size else np.zeros(0, bool)


def chosen_phrases(words: np.ndarray, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the phrases with the smallest hash of some window."""
    hashes = _sequence_hashes(words, PHRASE)
    whole = np.flatnonzero(_within(doc, window))
    if not len(whole):
        return whole, hashes[:0]
    # The least of a growing span: doubled steps, then one overlap, cover the window.
    span, least = 1, hashes
    places = window - PHRASE + 1
    while span * 2 <= places:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - places + span], least[places - span :])[whole]
    # A phrase is chosen where its hash is the least of a window that it lies in.
    reach = np.zeros(len(hashes), bool)
    for i in range(places):
        at = whole + i
        reach[at[hashes[at] == least]] = True
    starts = np.flatnonzero(reach)
    return starts, hashes[starts]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of every word, with the bytes and the words' ends."""
    data, bounds = utf8(texts)
    starts, ends, first = word_spans(data, bounds)
    return span_hashes(data, starts, ends), np.repeat(np.arange(len(first) - 1), np.diff(first)), data, ends, first


def _phrase_counts(docs: DataFrame, window: int) -> DataFrame:
    """(phrase, shard, n): chosen phrases with their number, one row for each piece of work."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, doc, *_ = _words(part.column(1))
                starts, phrases = chosen_phrases(words, doc, window)
                shard = part.column(0).to_numpy()[doc[starts]].astype(np.int64)
                order = np.lexsort((shard, phrases))
                phrases, shard = phrases[order], shard[order]
                new = np.ones(len(order), bool)
                new[1:] = (phrases[1:] != phrases[:-1]) | (shard[1:] != shard[:-1])
                at = np.flatnonzero(new)
                counts = np.diff(np.append(at, len(order)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrases[at].view(np.int64)), pa.array(shard[at].astype(np.int32)), pa.array(counts.astype(np.int32))], ["phrase", "shard", "n"]
                )

    return docs.select("shard", "text").mapInArrow(count, "phrase long, shard int, n int")


def occurrences(words: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Starts of all occurrences of the phrases that begin at ``phrases``, by an automaton."""
    if not len(phrases):
        return phrases
    letters = np.empty((len(words), LETTERS), np.uint8)
    for i in range(LETTERS):
        bits = words >> np.uint64(64 - LETTER_BITS * (i + 1)) & np.uint64((1 << LETTER_BITS) - 1)
        # Each place in a word has an alphabet of its own, so matches begin with a word.
        letters[:, i] = bits.astype(np.uint8) + (i << LETTER_BITS)
    text = letters.tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in (phrases * LETTERS).tolist():
        automaton.add_word(text[start : start + PHRASE * LETTERS])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    return (ends + 1) // LETTERS - PHRASE


def _ordered(texts: pa.Table) -> pa.Table:
    """The texts of a shard in the order of doc_id, then text; repeated rows once."""
    texts = texts.group_by(["doc_id", "text"], use_threads=False).aggregate([([], "count_all")])
    return texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _numbered(doc_ids: np.ndarray) -> np.ndarray:
    """The place of each text among those that bear its doc_id, from 0."""
    first = np.searchsorted(doc_ids, doc_ids, "left")
    return (np.arange(len(doc_ids)) - first).astype(np.int32)


def _candidates(docs: DataFrame, recurring: DataFrame, window: int) -> DataFrame:
    """(hash, check, doc_id, at, repeats): windows around recurring phrases, each once for each
    shard at its first place there, with its further places if there are any. ``at`` is the
    number of the text with this doc_id and the window's first word in it."""

    def find(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        texts = _ordered(texts.select(["doc_id", "text"]))
        ids = texts.column("doc_id").to_numpy()
        version = _numbered(ids)
        words, doc, _, _, first = _words(texts.column("text"))
        starts, hashes = chosen_phrases(words, doc, window)
        known = np.isin(hashes, phrases.column("phrase").to_numpy().view(np.uint64))
        found = occurrences(words, starts[known][np.unique(hashes[known], return_index=True)[1]])
        # Every window that contains an occurrence, by the ends of ranges of starts.
        marks = np.zeros(len(words) + 2, np.int64)
        np.add.at(marks, np.maximum(found - (window - PHRASE), 0), 1)
        np.add.at(marks, found + 1, -1)
        whole = _within(doc, window)
        at = np.flatnonzero(whole & (np.cumsum(marks)[: len(whole)] > 0))
        hashed = np.zeros(len(at), np.uint64)
        for i in range(window):
            hashed = hashed * _BASE + words[at + i]
        check = (mix(hashed ^ words[at]) >> np.uint64(33)).astype(np.int32)
        order = np.argsort(hashed, kind="stable")
        at, hashed, check = at[order], hashed[order], check[order]
        new = np.ones(len(at), bool)
        new[1:] = hashed[1:] != hashed[:-1]
        heads = np.flatnonzero(new)

        doc_id, place = ids[doc[at]], version[doc[at]].astype(np.int64) << 32 | (at - first[doc[at]])
        rest = np.append(0, np.cumsum(~new))
        offsets = np.append(rest[heads], rest[-1]).astype(np.int32)
        further = pa.StructArray.from_arrays([pa.array(doc_id[~new]), pa.array(place[~new])], ["doc_id", "at"])
        repeats = pa.ListArray.from_arrays(pa.array(offsets), further)
        # In the order of the texts, rows take less room on their way.
        return pa.table({
            "hash": hashed[heads].view(np.int64), "check": check[heads], "doc_id": doc_id[heads], "at": place[heads],
            "repeats": pc.if_else(pa.array(np.diff(offsets) > 0), repeats, pa.scalar(None, repeats.type)),
        }).take(np.argsort(at[heads]))

    shape = "hash long, check int, doc_id long, at long, repeats array<struct<doc_id:long,at:long>>"
    return docs.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(find, shape)


def _without(docs: DataFrame, gone: DataFrame, window: int) -> DataFrame:
    """The texts without all words of the windows in ``gone``."""

    def cut(texts: pa.Table, windows: pa.Table) -> pa.Table:
        copies = texts.select(["doc_id", "text"])
        texts = _ordered(copies)
        ids = texts.column("doc_id").to_numpy()
        _, doc, data, ends, first = _words(texts.column("text"))
        place = windows.column("at").to_numpy()
        number = np.searchsorted(ids, windows.column("doc_id").to_numpy(), "left") + (place >> 32)
        at = first[number] + (place & 0xFFFFFFFF)
        covered = np.zeros(len(doc) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + window, -1)
        removed = np.cumsum(covered)[:-1] > 0
        # A word goes with the blanks before it.
        _, bounds = utf8(texts.column("text"))
        begins = np.maximum(np.append(0, ends[:-1]) if len(ends) else ends, bounds[doc])
        stays = np.zeros(len(data) + 1, np.int64)
        np.add.at(stays, begins[removed], 1)
        np.add.at(stays, ends[removed], -1)
        stays = np.cumsum(stays)[:-1] == 0
        kept = np.append(0, np.cumsum(stays))[bounds]
        count = np.append(0, np.cumsum(removed))
        left = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[stays].tobytes()))
        result = pa.table({
            "doc_id": texts.column("doc_id"), "old": texts.column("text"), "text": left,
            "n_words": np.diff(first), "n_removed": count[first[1:]] - count[first[:-1]], "copies": texts.column("count_all"),
        })
        # Repeated rows are treated alike.
        again = np.repeat(np.arange(len(ids)), result.column("copies").to_numpy())
        empty = pc.is_null(result.column("old"))
        text = pc.if_else(empty, pa.scalar(None, pa.large_string()), result.column("text"))
        result = result.set_column(2, "text", text.cast(pa.string()))
        return result.select(["doc_id", "text", "n_words", "n_removed"]).take(again)

    shape = "doc_id long, text string, n_words long, n_removed long"
    return docs.groupBy("shard").cogroup(gone.groupBy("shard")).applyInArrow(cut, shape)


def drop_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``docs`` (doc_id, text): the text
    without each word that lies in ``window`` words in a row which begin earlier in the
    corpus as well, in a text with a smaller doc_id or further up in the same one.

    Words are runs of anything but blanks; blanks between them do not count. What is left
    keeps its blanks. Null texts stay null. Rows without doc_id stay as they are and are
    compared with nothing. Repeated rows are treated alike; of different texts with one
    doc_id the smaller comes first. Other columns are ignored."""
    if window < PHRASE:
        raise ValueError(f"a window has at least {PHRASE} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard: Column = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // SHARD_BYTES)).cast("int")
    sharded = known.withColumn("shard", shard)

    total = F.sum("n").over(Window.partitionBy("phrase"))
    recurring = _phrase_counts(sharded, window).withColumn("total", total).where("total > 1").select("shard", "phrase")
    found = _candidates(sharded, recurring, window)
    first = F.row_number().over(Window.partitionBy("hash", "check").orderBy("doc_id", "at")) == 1
    place = F.array(F.struct("doc_id", "at"))
    repeats = F.when(first, F.col("repeats")).otherwise(F.when(F.col("repeats").isNull(), place).otherwise(F.concat(place, "repeats")))
    gone = found.select(repeats.alias("gone")).select(F.inline("gone")).withColumn("shard", shard)
    without_id = docs.where("doc_id is null").select(
        "doc_id", "text", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")
    )
    return _without(sharded, gone, window).union(without_id)
