"""Exact top-k search by BM25 for many queries, as products of blocks.

The index is a table of shards, each an inverted index over some thousand documents in an
order that puts alike ones together. A block of alike queries meets a block of documents at
once: terms that are frequent in both are multiplied as dense matrices, all others posting
by posting. That gives scores in single precision. Only documents that may be among the
best k by them are scored again exactly, and the k-th score found so far keeps most of the
later ones out. Term frequencies are counted over all shards, so scores are those of one
large index and the best of all shards merge into the exact result.

Queries run in groups of limited size, which all shards get by broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.llm.textbatch import lower_ascii, mix, runs, slices, span_hashes, utf8

K1, B = 1.2, 0.75
#: Documents and queries that are matched at once.
DOC_BLOCK, QUERY_BLOCK, FEW = 2048, 256, 8
#: Least share of pairs of a query and a document with a term for which dense products pay.
DENSE = 0.01
SHARD_DOCS = 16_384
SHARD_BYTES = 48 << 20
#: Terms of all queries in one broadcast group, about.
QUERY_TERMS = 2_000_000

_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SHARD = "doc_ids binary, lengths binary, terms binary, begins binary, docs binary, counts binary, n_docs long, n_words long"


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of the distinct words of each text. A term is the hash of a
    run of letters and digits in lower case."""
    data, bounds = utf8(texts)
    data = lower_ascii(data)
    starts, ends, first = runs(_WORD[data], bounds)
    term, text = span_hashes(data, starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((term, text))
    term, text = term[order], text[order]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))) if len(term) else np.zeros(0, np.int64)
    return text[new], term[new], np.diff(np.append(new, len(term)))


def alike_first(text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """The numbers of ``n`` texts in an order in which neighbours share frequent terms, such
    as those of a language. (text, term) are the terms of each text, numbered from 0."""
    counts = np.bincount(term)
    frequent = np.argsort(-counts, kind="stable")[:256]
    place = np.full(len(counts), -1)
    place[frequent] = np.arange(len(frequent))
    at = place[term]
    text, at = text[at >= 0], at[at >= 0]
    # The directions in which the texts differ most, from some thousand of them.
    step = -(-n // 4096)
    some = text % step == 0
    sample = np.zeros((-(-n // step), len(frequent)), np.float32)
    sample[text[some] // step, at[some]] = 1
    sample -= sample.mean(axis=0)
    axes = np.linalg.eigh(sample.T @ sample)[1][:, -2:].T
    along = [np.bincount(text, axis[at], n) for axis in axes]
    return np.lexsort((along[-1], sum((x > x.mean()) << i for i, x in enumerate(along))))


def index_shards(docs: DataFrame) -> DataFrame:
    """The shards of an index over ``docs`` (doc_id, text), as arrays in binary columns."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        docs_held = bytes_held = 0

        def flush() -> pa.RecordBatch:
            ids, doc, term, count = (np.concatenate(x) for x in zip(*held, strict=True))
            if len(term):
                alike = alike_first(doc, np.unique(term, return_inverse=True)[1], len(ids))
                ids, doc = ids[alike], np.argsort(alike)[doc]
            order = np.lexsort((doc, term))
            doc, term, count = doc[order], term[order], count[order]
            begins = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
            arrays = (
                ids.astype("<i8"), np.bincount(doc, count, len(ids)).astype("<i4"), term[begins].astype("<u8"),
                np.append(begins, len(term)).astype("<i8"), doc.astype("<i4"), count.astype("<u4"),
            )
            columns = [pa.array([a.tobytes()], pa.binary()) for a in arrays] + [pa.array([len(ids)]), pa.array([int(count.sum())])]
            return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SHARD.split(", ")])

        for batch in batches:
            for part in (cut.slice(at, SHARD_DOCS) for cut in slices(batch) for at in range(0, cut.num_rows, SHARD_DOCS)):
                doc, term, count = term_counts(part.column(1))
                held.append((part.column(0).to_numpy(zero_copy_only=False), doc + docs_held, term, count))
                docs_held += part.num_rows
                bytes_held += part.column(1).nbytes
                if docs_held >= SHARD_DOCS or bytes_held >= SHARD_BYTES:
                    yield flush()
                    held, docs_held, bytes_held = [], 0, 0
        if held:
            yield flush()

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(build, SHARD)


class Queries:
    """A group of queries, alike ones together."""

    def __init__(self, asked: pa.Table):
        lists = asked["terms"].combine_chunks()
        ids, sizes = asked["query_id"].to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        terms, weights = lists.flatten().to_numpy().view(np.uint64), asked["weights"].combine_chunks().flatten().to_numpy()
        self.terms, first, term, counts = np.unique(terms, return_index=True, return_inverse=True, return_counts=True)
        # Frequent terms get small numbers, so that what belongs to them lies together.
        often = np.argsort(-counts, kind="stable")
        self.numbers = np.argsort(often).astype(np.int32)
        self.weights, term = weights[first[often]], self.numbers[term]
        alike = alike_first(np.repeat(np.arange(len(ids)), sizes), term, len(ids)) if len(terms) else np.arange(len(ids))
        begins = np.cumsum(sizes) - sizes
        self.ids, self.begins = ids[alike], np.append(0, np.cumsum(sizes[alike]))
        self.term = term[_ranges(begins[alike], sizes[alike])[0]].astype(np.int32)

    def search(self, shards: Iterator[dict], mean_length: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """query_id, doc_id and score of the ``k`` best documents that have any term of a query."""
        blocks = []
        for at in range(0, len(self.ids), QUERY_BLOCK):
            begins = self.begins[at : at + QUERY_BLOCK + 1]
            term = self.term[begins[0] : begins[-1]]
            blocks.append((begins - begins[0], term, *np.unique(term, return_inverse=True, return_counts=True)))
        # Scores of k documents for each query, as good as they were found so far.
        top = np.zeros((len(self.ids), k), np.float32)
        # Every term may add a rounding error to a score of single precision.
        error = 1 - (np.diff(self.begins) + 8) * 2.0**-22
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for shard in shards:
            held, near = [], []
            for docs in self._doc_blocks(shard, mean_length, k):
                for i, block in enumerate(blocks):
                    mine = slice(i * QUERY_BLOCK, (i + 1) * QUERY_BLOCK)
                    scores = self._scores(docs, *block)
                    groups = len(docs.ids) // max(1, len(docs.ids) // (8 * k))
                    # The best of each group of documents are different documents.
                    best = scores[:, : len(docs.ids) // groups * groups].reshape(len(scores), -1, groups).max(axis=1)
                    top[mine] = np.partition(np.hstack([top[mine], best]), groups, axis=1)[:, groups:]
                    least = np.maximum(top[mine].min(axis=1) * error[mine], np.finfo(np.float32).tiny).astype(np.float32)
                    at = np.flatnonzero(scores >= least[:, None])
                    near.append((at // len(docs.ids) + mine.start, np.full(len(at), len(held)), at % len(docs.ids), scores.ravel()[at]))
                held.append(docs)
            if near:
                query, block, doc, score = (np.concatenate(x) for x in zip(*near, strict=True))
                good = score >= top.min(axis=1)[query] * error[query]
                found.append(self._exact(held, query[good], block[good], doc[good]))
        query, doc_id, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((doc_id, -score, query))
        query = query[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return self.ids[query[best]], doc_id[order[best]], score[order[best]]

    def _doc_blocks(self, shard: dict, mean_length: float, k: int) -> Iterator[DocBlock]:
        """The documents of a shard with their postings of the terms asked for."""
        read = lambda name, kind: np.frombuffer(shard[name], kind)
        ids, known, doc = read("doc_ids", "<i8"), read("terms", "<u8"), read("docs", "<i4")
        if not len(doc) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, known), len(self.terms) - 1)
        term = np.repeat(np.where(self.terms[at] == known, self.numbers[at], -1), np.diff(read("begins", "<i8")))
        block = np.where(term >= 0, doc // DOC_BLOCK, -(-len(ids) // DOC_BLOCK)).astype(np.uint16)
        order = np.argsort(block, kind="stable")
        ends = np.cumsum(np.bincount(block))
        norm = K1 * (1 - B + B * read("lengths", "<i4") / mean_length)
        for number, first in enumerate(range(0, len(ids), DOC_BLOCK)):
            mine = order[ends[number - 1] if number else 0 : ends[number]] if number < len(ends) else order[:0]
            if len(mine):
                count = read("counts", "<u4")[mine].astype(np.float64)
                gain = count * (K1 + 1) / (count + norm[doc[mine]])
                yield DocBlock(ids[first : first + DOC_BLOCK], term[mine], doc[mine] - first, gain, len(self.terms), k)

    def _scores(self, docs: DocBlock, begins: np.ndarray, term: np.ndarray, vocabulary: np.ndarray, at: np.ndarray, frequency: np.ndarray) -> np.ndarray:
        """Scores of a block of documents for a block of queries, in single precision."""
        n, width = len(begins) - 1, len(docs.ids)
        query = np.repeat(np.arange(n), np.diff(begins))
        there = docs.sizes[vocabulary]
        dense = there * frequency >= DENSE * n * width
        column, mine = np.cumsum(dense) - 1, dense[at]
        left, right = np.zeros((n, dense.sum()), np.float32), np.zeros((dense.sum(), width), np.float32)
        left[query[mine], column[at[mine]]] = self.weights[term[mine]]
        posting, row = _ranges(docs.begins[vocabulary[dense]], there[dense], np.arange(len(right)))
        right[row, docs.doc[posting]] = docs.gain[posting]
        scores = left @ right
        rest = np.flatnonzero(~mine & (there[at] > 0))
        bounds = np.searchsorted(rest, begins)
        # A few queries at a time, so that what is worked on stays in the processor's cache.
        for first in range(0, n, FEW):
            few = rest[bounds[first] : bounds[min(first + FEW, n)]]
            posting, cell, weight = _ranges(docs.begins[term[few]], there[at[few]], (query[few] - first) * width, self.weights[term[few]])
            cell += docs.doc[posting]
            weight *= docs.gain[posting]
            own = scores[first : first + FEW]
            own += np.bincount(cell, weight, own.size).reshape(own.shape)
        return scores

    def _exact(self, held: list[DocBlock], query: np.ndarray, block: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, doc_id and exact score of pairs of a query and a document."""
        order = np.lexsort((query, block))
        query, block, doc = query[order], block[order], doc[order]
        doc_id, score = np.zeros(len(query), np.int64), np.zeros(len(query))
        weights = np.zeros(len(self.terms))
        starts = np.flatnonzero(np.append(True, (query[1:] != query[:-1]) | (block[1:] != block[:-1]))) if len(query) else []
        for start, end in zip(starts, np.append(starts[1:], len(query)), strict=True):
            docs, chosen = held[block[start]], doc[start:end]
            own = self.term[self.begins[query[start]] : self.begins[query[start] + 1]]
            weights[own] = self.weights[own]
            posting, row = _ranges(docs.doc_begins[chosen], docs.doc_sizes[chosen], np.arange(len(chosen)))
            score[start:end] = np.bincount(row, weights[docs.doc_term[posting]] * docs.doc_gain[posting], len(chosen))
            doc_id[start:end] = docs.ids[chosen]
            weights[own] = 0
        return query, doc_id, score


class DocBlock:
    """Postings of some neighbouring documents, by term and, exactly, by document."""

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, gain: np.ndarray, n_terms: int, k: int):
        """Of documents with the same postings only the ``k`` with the smallest ids are kept,
        as they rank before the others in every result."""
        by_doc = np.argsort(doc.astype(np.uint16), kind="stable")
        self.doc_term, self.doc_gain = term[by_doc], gain[by_doc]
        self.doc_sizes = np.bincount(doc, minlength=len(ids))
        self.doc_begins = np.cumsum(self.doc_sizes) - self.doc_sizes
        sums = np.append(np.uint64(0), np.cumsum(mix(self.doc_term.astype(np.uint64) + mix(self.doc_gain.view(np.uint64)))))
        mark = sums[self.doc_begins + self.doc_sizes] - sums[self.doc_begins]
        order = np.lexsort((ids, mark))
        kept = np.zeros(len(ids), bool)
        kept[order] = np.arange(len(ids)) - np.searchsorted(mark[order], mark[order]) < k
        if not kept.all():
            left = kept[doc]
            term, doc, gain = term[left], (np.cumsum(kept, dtype=np.int32) - 1)[doc[left]], gain[left]
        self.ids, self.doc_sizes, self.doc_begins = ids[kept], self.doc_sizes[kept], self.doc_begins[kept]
        self.doc, self.gain = doc, gain.astype(np.float32)
        starts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
        self.begins, self.sizes = np.zeros((2, n_terms), np.int32)
        self.begins[term[starts]], self.sizes[term[starts]] = starts, np.diff(np.append(starts, len(term)))


def _ranges(begins: np.ndarray, sizes: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """All numbers of the ranges in a row, with each range's values repeated."""
    numbers = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    return numbers + np.arange(len(numbers)), *(np.repeat(x, sizes) for x in values)


def _weighted_queries(queries: DataFrame, shards: DataFrame, n_docs: int) -> DataFrame:
    """(query_id, terms, weights): distinct terms with their inverse document frequency
    over all shards."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, begins in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(terms, "<i8")), pa.array(np.diff(np.frombuffer(begins, "<i8")))], ["term", "n"]
                )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, term, _ = term_counts(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(term.view(np.int64))], ["query_id", "term"])

    asked = queries.where("query_id is not null").select(F.col("query_id").cast("long"), F.col("text").cast("string"))
    pairs = asked.mapInArrow(split, "query_id long, term long").distinct()
    found = shards.select("terms", "begins").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.log(1 + (F.lit(n_docs) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    each = pairs.join(found, "term").groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("weight")))).alias("x"))
    return stage(each.select("query_id", F.col("x.term").alias("terms"), F.col("x.weight").alias("weights")), "queries")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: query_id, rank from 1, doc_id and score.

    ``docs`` has doc_id and text, ``queries`` has query_id and text. Each distinct word of
    a query counts once. Documents with equal scores rank by doc_id. A query without words,
    or whose words no document has, gets no rows; rows without an id are left out; rows
    that repeat a doc_id are documents of their own, and queries with one query_id are one
    query with the words of all. Other columns are ignored."""
    spark = docs.sparkSession
    shards = stage(index_shards(docs), "index")
    n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    weighted = _weighted_queries(queries, shards, n_docs or 0)
    total = weighted.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, -(-total // QUERY_TERMS))
    found = []
    for block in range(blocks):
        # About QUERY_TERMS terms, however many queries there are.
        mine = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        asked = spark.sparkContext.broadcast(Queries(mine))

        def answer(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
            found = asked.value.search(rows, n_words / n_docs if n_words else 1.0, k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "doc_id", "score"])

        hits = shards.mapInArrow(answer, "query_id long, doc_id long, score double")
        found.append(stage(_best(hits, k), "hits"))
        asked.unpersist()
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
