"""Removal of repeated passages, word by word, with DataFrame functions only.

A word goes when it lies in a window of 2 * ``grain`` words that begins earlier in the
corpus as well. Texts are winnowed: lines, which may be long and wrapped anywhere, count as
pieces of a few words, and of the pieces in each window the one with the least hash is its
fingerprint. Equal windows have equal fingerprints, wherever they are, and neighbours
mostly share one, so there is a row for some 13 words.

Places are then joined on their fingerprints. A fingerprint with one place is done. From the
others the match is extended both ways: first over all windows of the fingerprint at once,
and where places differ, at the ends of repeated passages, word by word. Each place is
compared with all others, so the first place of one passage never hides that of a longer
one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage

DOC = ["doc_id", "version"]
#: One word in LOW has a low hash, and seldom do more than NEAR of them lie in a window. Both
#: affect speed only.
LOW, NEAR = 8, 9


def _keyed(docs: DataFrame) -> DataFrame:
    """``version`` tells apart rows that bear one doc_id with different texts."""
    return docs.withColumn("version", F.xxhash64("text"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _words() -> Column:
    return F.array_remove(F.split("text", r"\s+"), "")


def _one_word(words: Column, start: Column, size: int) -> Column:
    """Whether the window repeats a single word."""
    return (words[start] == words[start + 1]) & (F.size(F.array_distinct(F.slice(words, start + 1, size))) == 1)


def _spans(words: Column, size: int, key: int) -> Column:
    """Windows of ``size`` words by their fingerprint: of the pieces of ``key`` words in the
    window the one that begins with the least hash, or the first of several. ``at`` is
    where that piece begins, ``start`` and ``last`` are the first and last of its windows."""
    reach = size - key + 1
    end = F.size(words) - size
    place = lambda x: F.shiftrightunsigned(F.shiftleft(x, 32), 32).cast("int")
    # Words with a low hash and their places in one number each. They hold the minimum of
    # every window that has one.
    low = F.array_compact(F.transform(words, lambda w, i: F.when(
        F.hash(w) < -(2**31) + 2**32 // LOW, F.shiftleft(F.hash(w).cast("long"), 32) + i
    )))

    def least(low: Column) -> Column:
        def windows(x: Column, i: Column) -> Column:
            lesser = lambda start, count: F.filter(F.slice(low, start, count), lambda y: y < x)
            # Few words are low, so that the next NEAR of them mostly fill a window.
            many = lambda far: F.when(F.abs(place(F.get(low, far)) - place(x)) < reach, reach).otherwise(NEAR)
            back = F.least(i, many(i - NEAR))
            before = F.try_element_at(lesser(i - back + 1, back), F.lit(-1))
            after = F.try_element_at(lesser(i + 2, many(i + NEAR)), F.lit(1))
            return F.struct(
                place(x).alias("at"),
                F.greatest(F.lit(0), place(x) - reach + 1, place(before) + 1).alias("start"),
                F.least(end, place(x), place(after) - reach).alias("last"),
            )

        return F.filter(F.transform(low, windows), lambda x: x["start"] <= x["last"])

    def without(low: Column) -> Column:
        """Windows between low words that are too far apart: each stands for itself."""
        places = F.transform(low, place)
        gaps = F.zip_with(F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(end + reach)), lambda a, b: F.struct(
            (a + 1).alias("start"), F.least(b - reach, end).alias("last")
        ))
        return F.flatten(F.transform(F.filter(gaps, lambda x: x["start"] <= x["last"]), lambda x: F.transform(
            F.sequence(x["start"], x["last"]), lambda s: F.struct(s.alias("at"), s.alias("start"), s.alias("last"))
        )))

    return _let(low, lambda low: F.concat(least(low), without(low)))


def window_spans(docs: DataFrame, grain: int) -> DataFrame:
    """(doc_id, version, key, whole, start, last, one_word): all windows of the texts,
    those with one fingerprint in one row."""
    size, key = 2 * grain, max(1, grain // 3)

    def described(words: Column) -> Column:
        spans = F.transform(
            _spans(words, size, key),
            lambda x: F.struct(
                F.xxhash64(F.slice(words, x["at"] + 1, key)).alias("key"),
                F.xxhash64(F.slice(words, x["start"] + 1, x["last"] - x["start"] + size)).alias("whole"),
                x["start"].alias("start"), x["last"].alias("last"),
                ((x["start"] == x["last"]) & _one_word(words, x["start"], size)).alias("one_word"),
            ),
        )
        return F.when(F.size(words) >= size, spans)

    return docs.select(*DOC, F.explode(_let(_words(), described)).alias("x")).select(*DOC, "x.*")


def _later(places: DataFrame, firsts: DataFrame, by: list[str]) -> DataFrame:
    """Rows of ``places`` that equal an earlier one. A run of one word does not count as a
    repeat of itself."""
    repeated = places.join(firsts.where("places > 1").select(*by, "first"), by)
    elsewhere = F.struct(*DOC) != F.struct("first.doc_id", "first.version")
    return repeated.where((F.struct(*DOC, "start", "last") > F.col("first")) & (elsewhere | ~F.col("one_word")))


def repeated_words(docs: DataFrame, grain: int) -> DataFrame:
    """(doc_id, version, start, stop) of words to delete, in ranges that may overlap."""
    size = 2 * grain
    first = [F.min(F.struct(*DOC, "start", "last")).alias("first"), F.count("*").alias("places")]
    spans = stage(window_spans(docs, grain), "spans")
    keys = stage(spans.groupBy("key").count().where("count > 1").select("key"), "keys")
    spans = stage(spans.join(keys, "key"), "shared-spans")
    firsts = stage(spans.groupBy("key", "whole").agg(*first), "first-spans")
    differing = firsts.groupBy("key").count().where("count > 1").select("key")
    ends = firsts.join(differing, "key").select("first.*").groupBy(*DOC).agg(F.collect_set(F.struct("start", "last")).alias("spans"))

    def windows(words: Column) -> Column:
        starts = F.flatten(F.transform("spans", lambda x: F.sequence(x["start"], x["last"])))
        return F.transform(starts, lambda s: F.struct(
            s.alias("start"), s.alias("last"), F.xxhash64(F.slice(words, s + 1, size)).alias("window"),
            _one_word(words, s, size).alias("one_word"),
        ))

    compared = docs.select(*DOC, "text").join(ends, DOC).select(*DOC, F.explode(_let(_words(), windows)).alias("x"))
    compared = stage(compared.select(*DOC, "x.*"), "windows")
    whole = _later(spans, firsts, ["key", "whole"]).select(*DOC, "start", "last")
    single = _later(compared, compared.groupBy("window").agg(*first), ["window"]).select(*DOC, "start", "last")
    return whole.union(single).select(*DOC, "start", (F.col("last") + size).alias("stop"))


def _merged(ranges: DataFrame) -> DataFrame:
    """(doc_id, version, gone): each document's ranges in order, joined where they touch."""
    order = Window.partitionBy(*DOC).orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)
    runs = ranges.withColumn("reached", reached).withColumn("run", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy(*DOC, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return runs.groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("gone"))


def _without(gone: Column) -> Column:
    """(text, removed_lines, removed_words) of a text without the words in ``gone``."""
    # Each word with the blanks after it on its line and, if it begins a line, all before it.
    pieces = F.regexp_extract_all(F.concat(F.lit("\n"), "text"), F.lit(r"\s*\S+[^\S\n]*|\s+$"), F.lit(0))
    line_of = F.flatten(F.transform(F.split("text", "\n"), lambda t, i: F.array_repeat(i, F.regexp_count(t, F.lit(r"\S+")))))
    bounds = F.concat(F.array(F.lit(0)), F.flatten(F.transform(gone, lambda x: F.array(x["start"], x["stop"]))))

    def flags(count: Column) -> Column:
        return _let(bounds, lambda b: F.flatten(F.zip_with(
            F.transform(b, lambda x, i: F.struct(x.alias("at"), (i % 2 == 1).alias("goes"))),
            F.concat(F.slice(b, 2, F.size(b)), F.array(count)),
            lambda x, stop: F.array_repeat(x["goes"], stop - x["at"]),
        )))

    def result(x: Column) -> Column:
        removed = F.filter(x["lines"], lambda line, i: x["goes"][i])
        lines = F.array_sort(F.array_except(removed, F.filter(x["lines"], lambda line, i: ~x["goes"][i])))

        def left(piece: Column, i: Column, lines: Column) -> Column:
            # Of a deleted word the line breaks before it stay, but not that of a deleted line.
            above = F.regexp_replace(piece, r"\n[^\S\n]*\S+[^\S\n]*$", "")
            before = F.regexp_replace(piece, r"\S+[^\S\n]*$", "")
            gone_line = piece.startswith("\n") & F.array_contains(lines, x["lines"][i])
            return F.when(~F.coalesce(F.get(x["goes"], i), F.lit(False)), piece).when(gone_line, above).otherwise(before)

        return _let(lines, lambda lines: F.struct(
            F.substring(F.array_join(F.transform(x["pieces"], lambda p, i: left(p, i, lines)), ""), 2, 2**31 - 1).alias("text"),
            lines.alias("removed_lines"), F.size(removed).cast("long").alias("removed_words"),
        ))

    return _let(line_of, lambda lines: _let(
        F.struct(pieces.alias("pieces"), lines.alias("lines"), flags(F.size(lines)).alias("goes")), result
    ))


def drop_repeated_passages(docs: DataFrame, grain: int = 25) -> DataFrame:
    """``docs`` without later repeats of passages of 2 * ``grain`` words or more.

    Passages may begin and end anywhere in a line; blanks and line breaks between words do
    not count. Of equal passages the first stays, by doc_id and then by place. A line that
    loses all its words goes with its line break, lines without words stay. One word
    repeated over and over is not a repeat of itself within its text. Two columns are
    added: removed_lines, the numbers of the lines that are gone from 0 in ascending order,
    and removed_words. Null texts stay null, rows without doc_id stay as they are, and rows
    that repeat a doc_id and its text are treated alike. Other columns are kept."""
    docs = docs.drop("removed_lines", "removed_words")
    others = F.struct(*[c for c in docs.columns if c != "text"])
    texts = _keyed(docs.select("doc_id", "text", others.alias("others")))
    gone = _merged(repeated_words(texts.where("doc_id is not null and text is not null"), grain))
    left = F.when(F.col("gone").isNotNull(), _without(F.col("gone")))
    found = texts.join(gone, DOC, "left").withColumn("left", left)
    return found.select(
        *[F.coalesce("left.text", "text").alias("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns],
        F.coalesce("left.removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        F.coalesce("left.removed_words", F.lit(0)).alias("removed_words"),
    )
