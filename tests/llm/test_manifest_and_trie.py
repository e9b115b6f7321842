"""Merkle manifests, tries of conversation beginnings and repeated words, against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle, prefix_trie, repeated_phrases
from tessera.llm.prefix_trie import Parentheses
from tessera.llm.repeated_phrases import drop_repeated_words


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root of a list of digests, and each one's siblings level by level."""
    nodes, under, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
        nodes, under = [sha(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in under[k]] for run in runs]
    return nodes[0], proofs


def manifest_of(rows, spark):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, root int")
    digest = merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    other = merkle.row_digest(F.col("doc_id"), F.col("source"), F.upper("text"))
    found = merkle.merkle_manifest(table.select("doc_id", "source", "root", digest.alias("leaf"), other.alias("changed")))
    text = lambda c: F.lower(F.hex(c))
    path = F.col("path")
    return found.select(
        "doc_id", "source", text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"), merkle.path_text(path).alias("proof"),
        text(merkle.folded(F.col("leaf"), path)).alias("same"), text(merkle.folded(F.col("changed"), path)).alias("changed"),
    ).collect()


def test_manifest_equals_trees_built_by_hand(spark):
    sizes = {None: 4, "": 1, "a": 30, "b": 3, "z": 10, "é": 2}
    rows = [(None if s == "b" and i == 0 else i, s, None if i == 1 else f"text {i}", 7) for s, n in sizes.items() for i in range(n)]
    rows += [(5, "a", "text 5", 7), (5, "a", "other", 7)]
    found = manifest_of(random.Random(1).sample(rows, len(rows)), spark)
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {s: [] for s in sizes}
    for i, s, t, _ in rows:
        leaves[s].append((-1 if i is None else i, sha(write(i), write(s), write(t))))
    trees = {s: tree([leaf for _, leaf in sorted(leaves[s])]) for s in sizes}
    root, upper = tree([t[0] for t in trees.values()])
    expected = sorted(
        (leaf, trees[s][0], root, "".join(proof + above))
        for s, above in zip(sizes, upper, strict=True) for (_, leaf), proof in zip(sorted(leaves[s]), trees[s][1], strict=True)
    )
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.same == r.root for r in found)
    assert sum(r.changed == r.root for r in found) == sum(t is None for _, _, t, _ in rows)


def test_manifest_of_few_rows(spark):
    assert manifest_of([], spark) == []
    (one,) = manifest_of([(1, None, "x", 0)], spark)
    assert one.leaf == one.subroot == one.root == one.same and one.proof == ""


def test_parentheses_close():
    rng = random.Random(1)
    for size in (1, 2, 31, 32, 33, 3000):
        steps, depth = [], 0
        for left in range(2 * size, 0, -1):
            step = 1 if depth == 0 or depth < left and rng.random() < 0.6 else -1
            steps.append(step)
            depth += step
        open_, closes = [], {}
        for i, step in enumerate(steps):
            if step == 1:
                open_.append(i)
            else:
                closes[open_.pop()] = i
        at = np.array(sorted(closes))
        assert Parentheses(np.array(steps)).close(at).tolist() == [closes[i] for i in at.tolist()]


def trie_of(conversations):
    """The expected rows for {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for key in members:
        if key:
            children[key[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for key, own in members.items():
        for d in range(len(key) + 1):
            leaves[key[:d]] += children[key] == 0
            saved[key[:d]] += (len(own) - 1) * len(key[-1][1]) if key else 0
    ends = lambda key: ",".join(str(c) for c in sorted(members[key]) if len(conversations[c]) == len(key))
    return {
        (min(own), len(key), min(members[key[:-1]]) if key else None, len(own), children[key], leaves[key], saved[key], sha(ends(key)))
        for key, own in members.items()
    }


@pytest.mark.parametrize("rows", [prefix_trie.SHARD_ROWS, 3])
def test_trie_equals_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", rows)
    rng = random.Random(2)
    # Made-up chats: many alike, one very long, two without turns, all beginnings repeated.
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["hi", "héllo", ""]))
    chats = {i: [turn() for _ in range(rng.randint(0, 4))] for i in range(60)}
    chats |= {i: [("user", "same"), ("bot", "again")] for i in range(100, 130)}
    chats |= {200: [("user", "same")] * 150, 201: [("user", "same")] * 70, 202: [], 5: []}
    table = [(c, None, None, None, 1) for c, turns in chats.items() if not turns]
    table += [(c, i, r or None, t or None, 1) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    table += [(None, 1, "user", "no conversation", 1)]
    rng.shuffle(table)
    found = prefix_trie.prefix_trie(spark.createDataFrame(table, "conv_id long, place int, role string, text string, depth int"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == trie_of(chats)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, place int, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0


@pytest.mark.parametrize("shard_bytes", [repeated_phrases.SHARD_BYTES, 500])
def test_repeated_words_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_phrases, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    pool = [f"v{rng.randrange(60)}é" for _ in range(300)]
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 70), (5, " ".join(pool)), (5, " ".join(pool[::-1])), (6, " ".join(pool))]
    for i in range(7, 60):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(250)
            words += pool[start : start + rng.randint(5, 50)] + [f"n{rng.randrange(9)}" for _ in range(rng.randint(0, 20))]
        texts.append((i, "".join(w + rng.choice([" ", "  ", "\n", "\x0b\t"]) for w in words)))
    texts += [texts[20], (None, texts[20][1])]
    found = drop_repeated_words(spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, n_words int")).collect()

    seen, expected = set(), []
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for i, text in sorted({t for t in texts if t[0] is not None}, key=lambda t: (t[0], t[1] or "")):
        words, gone = word.findall(text or ""), set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        expected += [(i, [w for k, w in enumerate(words) if k not in gone], len(words), len(gone))] * texts.count((i, text))
    expected.append((None, word.findall(texts[20][1]), len(word.findall(texts[20][1])), 0))
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
    assert order((r.doc_id, word.findall(r.text or ""), r.n_words, r.n_removed) for r in found) == order(expected)
    assert next(r.text for r in found if r.doc_id == 1) is None and next(r.text for r in found if r.doc_id == 3) == " \n\t "


def test_repeated_words_of_nothing(spark):
    assert drop_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
