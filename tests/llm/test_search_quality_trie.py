"""Ranked search, text quality and the trie of conversations against brute-force versions on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from codesync.llm import lexical, prefix_trie, quality

DOCS = "doc_id long, text string, lang string, id int, n int, score string"  # some names clash with inner ones
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, g, 1, 2, "x") for i, t, g in rows], DOCS)


# ------------------------------------------------------------------ ranked search

def ranked(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    total, held = sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) for t in asked}
        scores = []
        for i, c, n in counts:
            m = 75 + 25 * n * len(counts) // total
            score = sum(q * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, q in asked.items() if t in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(item, r, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("shard", [7, 1000])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical, "SHARD_DOCS", shard)
    rng = random.Random(4)
    words = ["The", "the", "of", "é", "É", "naïve", "x1", "a-b", "rare", "Zebra"] + [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randrange(1, 60)), "en") for i in range(150)]
    docs += [(500 + i, "the rare zebra", "en") for i in range(30)] + [(7, "rare rare", "en"), (7, "rare rare", "en")]
    docs += [(None, "the naïve zebra", None), (900, None, "en"), (901, " .,! ", "en"), (902, "é " * 20_000 + "zebra", "en")]
    items = [(1, "The rare zebra of w3"), (2, "the the the of of w1"), (3, None), (4, "unheard-of é naïve"), (5, "absent"), (None, "w2 w2 x1")]
    items += [items[0], (1, "another w5")]  # an equal row, and another text of the same item
    got = lexical.ranked_search(docs_of(spark, docs), spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert Counter(map(tuple, got.collect())) == ranked([d[:2] for d in docs], items[:6] + items[7:], 5)


def test_ranked_search_without_documents_or_items(spark):
    docs, items = docs_of(spark, [(1, "a b", "en")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.ranked_search(docs.limit(0), items).collect() == []
    assert lexical.ranked_search(docs, items.limit(0)).collect() == []


def test_pair_bounds_hold_and_are_tighter_than_single_ones():
    """Terms 0 and 1 are each strong in some document, but never strong together."""
    weights = np.array([10, 20, 30])
    terms, counts = np.array([0, 0, 1, 1, 2]), np.array([9, 1, 1, 9, 1])
    postings = lexical.Postings(np.arange(3), np.array([10, 2, 10]), np.array([1, 2, 2]), terms,
                                counts, weights, 3, 22, np.array([[0, 1]]))
    query = lexical.Query(np.array([0, 1, 2]), np.array([1, 1, 1]))
    reach, alone = postings.reach(query), postings.highest
    assert reach[2] < alone[0] + alone[1] and list(reach) == sorted(reach)
    ids, scores = postings.search(query, 1)
    assert scores.max() <= reach[3] and len(ids) == 3


# ------------------------------------------------------------------ quality

def counted(text):
    """Word and repeat counts by comparing every run of five words with all others."""
    text = text or ""
    words, seen, lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    runs = Counter(zip(*(words[i:] for i in range(5))))
    inside = {j for i, r in enumerate(zip(*(words[i:] for i in range(5)))) if runs[r] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)


def prose(rng, n, language="en"):
    common = {"en": ["the", "of", "and", "to", "in", "is"], "fr": ["le", "de", "et", "à", "les", "est"]}[language]
    letters = "abdeilnorstu" + ("éèç" if language == "fr" else "w")
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(n))


def test_quality_counts_equal_brute_force_and_strays_are_found(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 200, g) + ".", g) for i, g in enumerate(["en", "fr"] * 150)]
    one = prose(rng, 200)
    rows += [(1000 + i, one, "en") for i in range(150)]  # a third of all are copies of one text
    shouted = prose(rng, 300).upper().replace(" ", "!! ")
    table = " | ".join("".join(rng.choices("qxzkvj", k=6)) for _ in range(200))
    odd = [(2000, shouted, "en"), (2001, table, "en"), (2002, table, None), (2003, prose(rng, 300, "fr"), None),
           (2004, None, "en"), (2005, "", "fr"), (2006, "\n \n", "en"), (2007, "a b c d e f " * 5, "en"),
           (2008, "same line here\n" * 3 + prose(rng, 40) + "\r\n\x0b#&|< x", "en"), (None, prose(rng, 90), "rare"),
           (2009, "one two three four five " * 100_000, "en"), (2009, "\U0001f600 " * 30, "en")]
    got = quality.quality(docs_of(spark, rows + odd))
    found = defaultdict(list)
    for r in got.collect():
        found[r["doc_id"]].append(r)
    assert sum(map(len, found.values())) == len(rows + odd)
    for i, text, _ in rows + odd:
        counts = [tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in found[i]]
        assert (want := counted(text)) in counts
        if len(counts) == 1:
            assert found[i][0]["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert all(found[i][0]["kept"] for i, _, _ in rows)
    assert [found[i][0]["kept"] for i in (2000, 2001, 2002, 2003, 2004, None)] == [False, False, False, True, False, True]


def test_quality_of_no_documents(spark):
    assert quality.quality(docs_of(spark, [(1, "a", "en")]).limit(0)).collect() == []


def test_divergence_is_a_distance_from_0_to_1():
    p, q = np.array([1.0, 0.0]), np.array([0.0, 1.0])
    assert quality.divergence(p, p) == 0 and quality.divergence(p, q) == 1
    assert quality.divergence(p, (p + q) / 2) == pytest.approx(0.5579, abs=1e-3)


# ------------------------------------------------------------------ trie

def trie(conversations):
    """All nodes from the sets of conversations that share each beginning."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        nodes, open_nodes = [], [node]
        while open_nodes:
            nodes.append(open_nodes.pop())
            open_nodes += children[nodes[-1]]
        return sum(not children[n] for n in nodes), sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in nodes if n)

    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n),
             hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in list(members.items())}


@pytest.mark.parametrize("shard_turns", [10**6, 60])
def test_trie_equals_sets_of_shared_beginnings(spark, shard_turns):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no it is", "", "a\tb  c"]))
    conversations = {3 * c: tuple(turn() for _ in range(rng.choice([0, 1, 2, 3, 5, 40]))) for c in range(150)}
    conversations |= {10**9 * c + 1: (("user", "hello there"),) * 3 for c in range(80)}  # one common conversation
    rows = [(c, None if k == 0 else k, r or None, t or None, 0) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(table, ids, shard_turns).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == trie(conversations)


def test_trie_of_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
