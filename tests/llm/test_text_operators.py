"""Corpus operators against brute force, exact round trips and the tokenizer libraries."""

import functools
import hashlib
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import near_dedup, simple8b
from tessera.llm.exact_dedup import CuckooFilter, DigestIndex, exact_duplicates
from tessera.llm.line_dedup import drop_repeated_passages
from tessera.llm.near_dedup import near_duplicates, shingle_sets
from tessera.llm.packing import pack_documents, packing_patterns
from tessera.llm.search import search
from tessera.llm.sentencepiece_lattice import best_path, decode_documents, encode_documents, lattices
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.warc import derive, derived_records, digest, plain_text
from tessera.llm.word_tokens import WordEncoder

# Invented texts with the odd cases that every operator must bear.
ODD = [
    (1, "one two three"), (2, None), (3, ""), (4, "  \n\t "), (5, "ONE two Three"), (6, "word " * 5000),
    (7, "é ́ 日本語 😀　x"), (8, "a  b\n\n c "), (9, "one two three"), (9, "one two three"), (None, "no id"),
]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in ODD], "doc_id long, text string, digest string, component_id int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name))


def library_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_exact_duplicates_keep_the_largest_id(odd):
    rows = exact_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    groups = defaultdict(list)
    for i, t in ODD:
        groups[hashlib.sha256((t or "").lower().encode()).digest()].append(i)
    for r in rows:
        mine = groups[bytes(r.digest)]
        assert r.group_size == len(mine)
        assert r.keep_id == max((i for i in mine if i is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)


def test_cuckoo_index_grows_and_forgets():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    index = DigestIndex(capacity=64)
    for i, d in enumerate(digests):
        index.add(d, i)
        index.add(d, i - 1)
    assert index.capacity >= 5000 and all(d in index.filter for d in digests)
    assert index.keys[digests[7]] == (7, 2)
    for d in digests[:2500]:
        index.remove(d, 2)
    assert len(index.keys) == 2500 and all(d in index.filter for d in digests[2500:])
    assert sum(d in index.filter for d in digests[:2500]) < 25
    small = CuckooFilter(8)
    assert not all(small.insert(d) for d in digests[:200])


def shingles(text, words):
    parts = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    parts = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in parts]
    if len(parts) < words:
        return {tuple(parts)} if parts else set()
    return {tuple(parts[i : i + words]) for i in range(len(parts) - words + 1)}


def components(texts, words, percent=80):
    sets = {i: shingles(t, words) for i, t in texts}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and both * 100 >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("short_list", [near_dedup.SHORT_LIST, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, short_list):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", short_list)
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rng = random.Random(5)
    texts = []
    for group in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(len(base) // 12 + 1)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10_000)}"
            texts.append((len(texts), " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=2).collect()
    expected = components(texts, 2)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert sum(r.kept for r in found) == len(set(expected.values()))


def test_an_unlucky_sketch_does_not_part_near_copies(spark):
    # 500 words in the order of their hashes; 400 are in both texts, but only 36 of the first 64.
    words = [f"w{i}" for i in range(500)]
    words.sort(key=dict(zip(words, (int(s[0]) for s in shingle_sets(pa.array(words), 1)), strict=True)).get)
    alone = words[36:64] + words[-72:]
    texts = [(k, " ".join(w for w in words if w not in alone[1 - k :: 2])) for k in range(2)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=1, percent=80).collect()
    assert [r.component_id for r in found] == [0, 0]


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicates(odd, words=2).collect()
    assert len(rows) == len(ODD)
    root = {r.doc_id: r.component_id for r in rows}
    assert root[9] == root[5] == root[1] == 1 and root[2] == 2 and root[3] == 3
    assert {r.kept for r in rows if r.doc_id is None} == {True}


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 60, 4095, 4096, 4097, 20_000):
        for top in (1, 50_257, 2**31, 2**64 - 1):
            values = rng.integers(0, top, size, dtype=np.uint64, endpoint=True)
            values[::3] = 3
            assert (simple8b.decode(simple8b.encode(values)) == values).all()


def test_token_files_hold_all_ids_in_order(spark, odd, scratch_dir):
    write_token_files(odd, f"{scratch_dir}/ids", tokenizer("byte_bpe_50k.json"), end_id=0)
    rows = read_token_files(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: -1 if i is None else i)
    at = 0
    for r in rows:
        text = dict(ODD)[r.doc_id]
        assert r.token_ids == [*library_ids("byte_bpe_50k.json", text), 0]
        assert (r.start, r.n_tokens) == (at, len(r.token_ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4"))
        at += r.n_tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_in_texts_have_their_own_ids(name):
    with open(tokenizer(name), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    marks = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "a", " ", "  ", "\n", "b.", "9", "é"]
    rng = random.Random(4)
    texts = ["a <|endoftext|> b", "<|endof", "text|>", "", *("".join(rng.choices(marks, k=8)) for _ in range(300))]
    ids, bounds = encoder.encode(pa.array(texts))
    assert [ids[a:z].tolist() for a, z in zip(bounds[:-1], bounds[1:], strict=True)] == [library_ids(name, t) for t in texts]


def test_packing_places_every_id_once(odd):
    rows = pack_documents(odd, tokenizer("word_bpe_49k.json"), end_id=1, limit=64).collect()
    for i in {i for i, _ in ODD}:
        ids = np.array([*library_ids("word_bpe_49k.json", dict(ODD)[i]), 1], "<u4")
        pieces = Counter((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == i)
        times = sum(j == i for j, _ in ODD)
        assert pieces == {(a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64]), len(ids)): times for a in range(0, len(ids), 64)}
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


def test_patterns_use_the_histogram_up():
    rng = random.Random(2)
    histogram = Counter(rng.randint(1, 100) for _ in range(5000))
    patterns = packing_patterns(histogram, 100)
    used = Counter()
    for lengths, count in patterns:
        assert sum(lengths) <= 100
        for x in lengths:
            used[x] += count
    assert used == histogram
    assert sum(c for _, c in patterns) * 100 < 1.03 * sum(k * v for k, v in histogram.items())


def test_sentencepiece_ids_equal_the_library(odd):
    import sentencepiece

    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = decode_documents(encode_documents(odd, model), model).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.piece_ids == m.encode(r.text or "")
        assert r.decoded == (r.text or "")


def test_unigram_fold_finds_the_best_path(spark):
    # A made-up model in which the longest first piece is not on the best path.
    pieces = spark.createDataFrame([("a", 1, -5.0), ("ab", 2, -4.0), ("b", 3, -5.0), ("bc", 4, -1.0), ("c", 5, -9.0)], "piece string, id int, score double")
    words = spark.createDataFrame([("abc",), ("ab",), ("aéc",)], "word string")
    found = {r.word: r.ids for r in best_path(lattices(words, pieces), 100).collect()}
    assert found == {"abc": [1, 4], "ab": [2], "aéc": [1, 100 + 0xC3, 100 + 0xA9, 5]}


def test_later_passages_go_and_the_first_stays(spark, odd):
    passage = "\n".join(f"line {i} " + " ".join(f"p{i}{k}" for k in range(18)) for i in range(4))
    short = "a short line that many documents share"
    docs = [(10, f"first\n{passage}\nend"), (11, f"{short}\n{passage}\nother end"), (12, f"{short}\nnothing else"), (13, passage + "\n" + passage)]
    rows = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[10].text == docs[0][1] and rows[10].removed_lines == []
    assert rows[11].text == f"{short}\nother end" and rows[11].removed_words == 80
    assert rows[12].text == docs[2][1]
    assert rows[13].text == "" and len(rows[13].removed_lines) == 8
    # Columns named like the operator's own are kept.
    named = odd.selectExpr("*", "doc_id + 1 as gone", "'l' as left", "'v' as version", "text as others")
    odd_rows = drop_repeated_passages(named).collect()
    assert {r.doc_id: r.text for r in odd_rows} == dict(ODD) and len(odd_rows) == len(ODD)
    assert all((r.left, r.version, r.others) == ("l", "v", r.text) and r.gone == (r.doc_id and r.doc_id + 1) for r in odd_rows)


def test_passages_that_begin_and_end_inside_lines_go(spark):
    rng = random.Random(5)
    passage = [f"w{i}" for i in range(60)]
    docs = [(1, "start " + " ".join(passage) + " end"), (2, "  a b " + " ".join(passage[:30]) + "\n\n" + " ".join(passage[30:]) + " c\nd ")]
    # Made-up texts of copied and new stretches of words, in lines of any length.
    pool = [f"v{rng.randrange(40)}" for _ in range(400)]
    for i in range(3, 60):
        words = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(340)
            words += pool[start:start + rng.randint(5, 90)] + [f"n{rng.randrange(9)}" for _ in range(rng.randint(0, 30))]
        docs.append((i, "".join(w + rng.choice([" ", " ", "  ", "\n", "\n\n "]) for w in words)))
    seen, expected = set(), {}
    for i, text in docs:
        words, gone = text.split(), set()
        for s in range(len(words) - 49):
            window = tuple(words[s:s + 50])
            if window in seen:
                gone.update(range(s, s + 50))
            seen.add(window)
        expected[i] = ([w for k, w in enumerate(words) if k not in gone], len(gone))
    rows = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i: (r.text.split(), r.removed_words) for i, r in rows.items()} == expected
    assert rows[2].text == "  a b \n\nc\nd " and rows[2].removed_lines == []


def test_a_part_seen_earlier_does_not_hide_a_longer_repeat(spark):
    def lines(name, count):
        return [" ".join(f"{name}l{k}w{i}" for i in range(10)) for k in range(count)]

    docs, expected = [], {}
    for n in range(40):
        passage = lines(f"p{n}", 6)
        for i, part in ((n, passage[1:5]), (100 + n, passage), (200 + n, passage)):
            above, below = lines(f"a{i}", 4), lines(f"b{i}", 4)
            docs.append((i, "\n".join(above + part + below)))
            expected[i] = "\n".join(above + below) if i >= 200 else docs[-1][1]
    rows = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows == expected


def test_search_equals_a_full_scan(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(f"t{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, docs[5][1]), (None, "t1")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = table.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    found = defaultdict(list)
    for r in search(table, asked, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, round(r.score, 9)))
    known = [(i, Counter((t or "").split())) for i, t in docs if i is not None]
    mean = sum(sum(c.values()) for _, c in known) / len(known)
    frequency = Counter(w for _, c in known for w in c)
    for query, words in known:
        if query % 20:
            continue
        scores = []
        for i, c in known:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            idf = {w: np.log(1 + (len(known) - frequency[w] + 0.5) / (frequency[w] + 0.5)) for w in words if w in c}
            if idf:
                scores.append((-round(sum(x * c[w] * 2.2 / (c[w] + norm) for w, x in idf.items()), 9), i))
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_search_lists_copies_by_id_over_all_blocks(spark):
    table = spark.createDataFrame([(i, f"all of w{i % 700} v{i % 7}") for i in range(7000)][::-1], "doc_id long, text string")
    asked = table.where("doc_id % 500 = 0").withColumnRenamed("doc_id", "query_id")
    found = defaultdict(list)
    for r in search(table, asked, k=12).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.doc_id)
    # The ten copies come first, then those that share all words but one.
    for query in range(0, 7000, 500):
        copies = list(range(query % 700, 7000, 700))
        others = [i for i in range(query % 7, 7000, 7) if i not in copies]
        assert found[query] == copies + others[:2]


def test_derived_records_refer_to_their_response(spark):
    # A made-up capture.
    page = '<html><head><title>A &amp; B</title><script>var x="</p>";</script></head><body><p>Hello<br>w&ouml;rld</p><a href="/x">link</a></body></html>'
    rows = [("<urn:uuid:1>", "http://example.com/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", page, None, 7), (None,) * 7]
    shape = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, page_id int"
    found = derived_records(spark.createDataFrame(rows, shape)).collect()
    meta, text = (next(r for r in found if r.page_id == 7 and r.warc_type == k) for k in ("metadata", "conversion"))
    assert len(found) == 4
    assert text.block == "A & B\nHello\nwörld\nlink" and text.refers_to == meta.refers_to == "<urn:uuid:1>"
    assert text.concurrent_to == meta.record_id and text.content_length == len(text.block.encode())
    assert text.block_digest == digest(text.block.encode())
    assert f"source-payload-digest: {digest(page.encode())}\r\n" in meta.block
    assert "source-http-header: Server: s\r\n" in meta.block and "outlink: /x\r\n" in meta.block
    assert plain_text("<script>never closed") == "" and plain_text("1 < 2") == "1 < 2"


@pytest.mark.parametrize("part", ["<a ", "<a href=", "<title>", "<title ", "<!-", "<p ", "</", "<script ", " \n", "<a x='"])
def test_malformed_pages_take_linear_time(part):
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    assert len(derive("<urn:uuid:1>", None, None, None, page, None)) == 2
    assert time.process_time() - start < 2


def test_operators_accept_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, f"{scratch_dir}/ids", tokenizer("byte_bpe_50k.json"), end_id=0)
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    for result in (
        exact_duplicates(none), near_duplicates(none), drop_repeated_passages(none), encode_documents(none, model),
        pack_documents(none, tokenizer("word_bpe_49k.json"), 1), read_token_files(spark, f"{scratch_dir}/ids"),
        search(none, none.withColumnRenamed("doc_id", "query_id")),
    ):
        assert result.count() == 0
