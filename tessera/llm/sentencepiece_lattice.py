"""SentencePiece encoding as a join of substrings with the piece table.

Words become rows: their substrings up to the longest piece are joined with the piece
table, the matches are grouped by word into a lattice, and a fold over the lattice picks
the pieces. A unigram model's fold finds the path with the highest total score (Viterbi).
A byte-pair model's fold joins the neighbours with the best score until none are left,
because such a model's scores are the order of its merges and no sums.

The piece table is small and goes to every task, so a word's matches follow one another
where the word was, and nothing is shuffled: each few megabytes of text travel behind the
rows of their rare words, and take the ids up at the end of the same task."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.llm.staging import stage
from tessera.llm.textbatch import slices, utf8
from tessera.llm.word_tokens import KnownWords, words_at

SPACE = "▁"
#: Words of more characters, mostly addresses and junk, go to the library's own encoder,
#: as a fold takes time with the square of their length.
LONGEST = 40
#: Frequent words whose ids every task gets; the others are joined to the texts.
COMMON = 1 << 18
#: Documents from which the frequent words are taken, about. The choice affects speed only.
SAMPLE = 20_000


def piece_table(spark: SparkSession, model: bytes) -> tuple[DataFrame, int]:
    """(piece, id, score) of a model's pieces with spaces as such, and the id of byte 0."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
    rows = [(m.id_to_piece(i).replace(SPACE, " "), i, m.get_score(i)) for i in own]
    if any(" " in p.lstrip(" ") and p.strip(" ") or "\n" in p for p, _, _ in rows):
        raise ValueError("the model has pieces that reach over the end of a word")
    return spark.createDataFrame(rows, "piece string, id int, score double"), m.piece_to_id("<0x00>")


def lattices(rows: DataFrame, pieces: DataFrame, first_best: bool = False) -> DataFrame:
    """``rows``, which have a column word, in their order with the words' lattices: n, the
    word's length, and the scores and ids of the pieces from each start to each end, at
    start * n + end. Where there is no piece, the score is minus infinity and the id is -1.
    Rows with a null word pass through. With ``first_best``, scores are less by a 64th of
    the start, which puts the first of equal whole scores above the others."""
    longest, kept = pieces.agg(F.max(F.length("piece"))).first()[0], rows.columns
    word = kept.index("word")
    left = F.length("word") - F.col("start")
    start = F.explode_outer(F.sequence(F.lit(0), F.length("word") - 1)).alias("start")
    size = F.explode_outer(F.when(left > 0, F.sequence(F.lit(1), F.least(F.lit(longest), left)))).alias("size")
    spans = rows.withColumn("row", F.monotonically_increasing_id()).select("*", start).select("*", size)
    spans = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    # The piece table is as large as the model, however long the texts are.
    found = spans.join(F.broadcast(pieces), "piece", "left").where("id is not null or size = 1 or word is null")

    shape = _with_columns(rows, "n int, scores array<double>, ids array<int>")

    def group(part: pa.RecordBatch, begins: np.ndarray) -> pa.RecordBatch:
        start, size, score, piece = (pc.fill_null(c, 0).to_numpy() for c in part.columns[-4:])
        there = np.flatnonzero(part.columns[-1].is_valid())
        own = [c.take(pa.array(begins)) for c in part.columns[: len(kept)]]
        n = pc.fill_null(pc.utf8_length(own[word]), 0).to_numpy().astype(np.int64)
        ends = np.append(0, np.cumsum(n * n + 1))
        row = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, part.num_rows)))[there]
        cell = ends[row] + start[there] * (n[row] + 1) + size[there]
        scores, ids = np.full(ends[-1], -np.inf), np.full(ends[-1], -1, np.int32)
        scores[cell], ids[cell] = score[there], piece[there]
        bounds = pa.array(ends, pa.int32())
        lattice = [pa.array(n, pa.int32()), pa.ListArray.from_arrays(bounds, scores), pa.ListArray.from_arrays(bounds, ids)]
        return pa.RecordBatch.from_arrays(own + lattice, shape.names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            # The last row's matches may go on in the next batch.
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            row = rest.column(len(kept)).to_numpy()
            begins = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(1, np.int64)
            if begins[-1]:
                yield group(rest.slice(0, begins[-1]), begins[:-1])
                rest = rest.slice(begins[-1])
        if rest is not None and rest.num_rows:
            yield group(rest, np.zeros(1, np.int64))

    score = F.col("score") - F.col("start") / 64 if first_best else F.col("score")
    return found.select(*kept, "row", "start", "size", score.alias("score"), "id").mapInArrow(gather, shape)


def _with_columns(rows: DataFrame, more: str) -> StructType:
    """The schema of ``rows``, where all may be null, with more columns."""
    return StructType([*(StructField(f.name, f.dataType) for f in rows.schema), *StructType.fromDDL(more)])


def _with_ids(lattice: DataFrame, cuts: str, byte_0: int) -> DataFrame:
    """The ids of the pieces between neighbouring cuts, in place of the lattice; a
    character without one is spelled as its UTF-8 bytes."""
    spelled = f"transform(sequence(1, octet_length(c)), k -> cast(conv(substring(hex(c), 2 * k - 1, 2), 16, 10) as int) + {byte_0})"
    ids = F.expr(f"""
        flatten(transform(slice(cuts, 1, size(cuts) - 1), (a, i) ->
            if(ids[a * n + cuts[i + 1]] >= 0,
               array(ids[a * n + cuts[i + 1]]),
               flatten(transform(array(substring(word, a + 1, 1)), c -> {spelled})))))""")
    return lattice.withColumn("cuts", F.expr(cuts)).withColumn("ids", ids).drop("cuts", "n", "scores")


def merged(lattice: DataFrame, byte_0: int) -> DataFrame:
    """Ids in place of the lattice, by a byte-pair model: of all neighbours that make a
    piece, the pair with the best score is joined, the first of equals, as often as
    possible. Such scores are whole numbers, and the lattice has the start as a fraction."""
    cuts = """
        aggregate(sequence(1, n), sequence(0, n), (cuts, step) ->
            transform(array(array_max(zip_with(cuts, slice(cuts, 3, n), (a, z) -> scores[a * n + z]))), best ->
                if(best > -1e300D, array_remove(cuts, cuts[array_position(cuts, int((ceil(best) - best) * 64))]), cuts))[0])"""
    return _with_ids(lattice, cuts, byte_0)


def best_path(lattice: DataFrame, byte_0: int) -> DataFrame:
    """Ids in place of the lattice, by a unigram model: the pieces with the highest total
    score. A character without a piece costs more than any piece."""
    cuts = """
        aggregate(sequence(1, n), array(struct(0D as total, array(0) as cuts)), (best, end) ->
            concat(best, array(array_max(transform(sequence(0, end - 1), a ->
                struct(best[a].total + greatest(scores[a * n + end], if(end - a = 1, -1e6D, -1e300D)) as total,
                       concat(best[a].cuts, array(end)) as cuts))))),
            best -> best[n].cuts)"""
    return _with_ids(lattice, cuts, byte_0)


def encode_words(rows: DataFrame, model: bytes, unigram: bool = False) -> DataFrame:
    """``rows``, which have a column word, in their order with one more column, ids. Words
    are not empty and have at most LONGEST characters; a null word has no ids."""
    pieces, byte_0 = piece_table(rows.sparkSession, model)
    return (best_path if unigram else merged)(lattices(rows, pieces, first_best=not unigram), byte_0)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Words with the spaces before them, and line ends as words of their own: where they
    start, the words, and the bounds of each text. A space is put before each text."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(space, texts, nothing))
    data, bounds = utf8(texts)
    begins = data == 10
    begins[1:] |= (data[:-1] == 10) | (data[1:] == 32) & (data[:-1] != 32)
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    return *words_at(data, begins), bounds


def _common_words(docs: DataFrame, model: bytes, unigram: bool) -> KnownWords:
    share = min(1.0, SAMPLE / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def counted(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                for x in pc.value_counts(split_words(part.column(0))[1].cast(pa.large_string())).to_pylist():
                    found[x["values"]] += x["counts"]
                if len(found) >= COMMON // 2:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    totals = sample.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = stage(totals.where(f"n > 1 and length(word) <= {LONGEST}").orderBy(F.desc("n"), "word").limit(COMMON).select("word").repartition("word"), "words")
    rows = encode_words(top, model, unigram).toArrow()
    known = KnownWords()
    known.add(rows["word"].to_pylist(), rows["ids"].to_pylist())
    return known


def encode_documents(docs: DataFrame, model: bytes, unigram: bool = False) -> DataFrame:
    """``docs`` with one more column, piece_ids: the ids of the whole text by the model
    file whose bytes are ``model``. A null or empty text has none. All other columns are
    kept, whatever they hold, except a former piece_ids."""
    docs = docs.drop("piece_ids")
    names, text = docs.columns, docs.columns.index("text")
    common = docs.sparkSession.sparkContext.broadcast(_common_words(docs, model, unigram))
    # Other names, as those of the documents' columns may be in use on the way.
    docs = docs.toDF(*(f"column {i}" for i in range(len(names))))
    kept = docs.columns

    def rare_words_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, kept[text]):
                distinct = split_words(part.column(text))[1].dictionary.to_pylist()
                rare = [w for w in distinct if w not in common.value.slots and len(w) <= LONGEST]
                if rare:
                    yield pa.RecordBatch.from_arrays([*(pa.nulls(len(rare), c.type) for c in part.columns), pa.array(rare)], [*kept, "word"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.nulls(part.num_rows, pa.string())], [*kept, "word"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library, shared = sentencepiece.SentencePieceProcessor(model_proto=model), common.value
        own: dict[str, list[int]] = {}
        after_texts = False

        def ids_of(word: str) -> Sequence[int]:
            if (i := shared.slots.get(word)) is not None:
                return shared.ids[shared.ends[i] : shared.ends[i + 1]]
            # A line end in front keeps the encoder's own space apart from the word.
            return own[word] if len(word) <= LONGEST else library.encode("\n" + word)[2:]

        for batch in batches:
            is_text = batch.column(len(kept)).is_null().to_numpy(zero_copy_only=False)
            turns = np.flatnonzero(np.diff(is_text)) + 1
            for a, z in itertools.pairwise([0, *turns.tolist(), batch.num_rows]):
                run = batch.slice(a, z - a)
                if a < z and not is_text[a]:
                    if after_texts:
                        own = {}
                    own.update(zip(run.column(len(kept)).to_pylist(), run.column(len(kept) + 1).to_pylist(), strict=True))
                    after_texts = False
                    continue
                after_texts = True
                for part in slices(run, kept[text]):
                    starts, coded, bounds = split_words(part.column(text))
                    distinct = coded.dictionary.to_pylist()
                    known = KnownWords()
                    known.add(distinct, [ids_of(w) for w in distinct])
                    ids, ends = known.spell(coded, distinct)
                    lists = pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, bounds)], pa.int32()), pa.array(ids.astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], lists], [*kept, "piece_ids"])

    rows = docs.mapInArrow(rare_words_first, _with_columns(docs, "word string"))
    shape = _with_columns(docs, "piece_ids array<int>")
    return encode_words(rows, model, unigram).mapInArrow(spell, shape).toDF(*names, "piece_ids")


def decode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with its column piece_ids turned back into texts, in a column decoded."""

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        return pd.Series([m.decode([int(i) for i in x]) if x is not None else None for x in ids])

    return docs.withColumn("decoded", text("piece_ids"))
