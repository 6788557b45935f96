"""Corpus operators against brute-force versions on small rows made up for the tests, odd rows included."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from codesync.llm import boilerplate, components, decontamination, extraction, licenses, packing, secrets, sharding, simhash, topk, toxicity
from codesync.llm.components import connected_components
from codesync.llm.license_texts import LICENSE_NOTICES

DOCS = "doc_id long, text string, source string, key string, id int, row string"  # some names clash with inner ones
WORDS = "amber basin cedar delta ember fjord grove harbor island juniper kettle lantern meadow nectar orchard pebble".split()


def docs_of(spark, texts, sources=None):
    rows = [(i, t, (sources or ["a", "b", None])[i % len(sources or "abc")], "k", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] + [(5, 5), (None, 7)]
    root = {v: v for e in edges if None not in e for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for u, v in edges:
        if u is not None:
            a, b = sorted((find(u), find(v)))
            root[b] = a
    got = {r.vertex: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert all(got.get(v, v) == find(v) for v in root)


def test_neighbours_of_one_vertex_are_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        star = spark.range(1, 60_000, numPartitions=8).select((F.col("id") % 50 * (F.col("id") % 3 > 1).cast("int")).alias("u"), F.col("id").alias("v"))
        hung = components._hang_on_least(star)
        assert len(hung.collect()) == 59_999
        assert "skew=true" in hung._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_flip_masks_meet_for_all_pairs_within_the_distance(distance):
    rng = random.Random(distance)
    shared, further = map(set, simhash.flip_masks(distance))
    for _ in range(300):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance)))
        wide = shared | further if flips.bit_count() % 2 else shared
        assert any(flips ^ m in shared for m in wide)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = [prose(rng, 120) for _ in range(12)]
    texts = [None, "", " \t", "One", "one two", *base, *base[:4]]
    texts += [" ".join(w if rng.random() > 0.01 else "new" for w in t.split()) for t in base for _ in range(6)]

    def plain(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) if w]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    kept = simhash.keep_one_of_each(docs_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs_of(spark, []).columns


def test_boilerplate_keeps_one_copy_of_shared_lines(spark):
    shared, local = "this line stands on many sites", "this line repeats on one site"
    texts = [f"{shared}\nown text of document {i}\nshort\n{local if i % 6 == 0 else ''}" for i in range(30)] + [None, "", shared]
    docs = docs_of(spark, texts, ["a", "b", "c", "d", "e", None])
    got = {r.doc_id: r for r in boilerplate.without_boilerplate(docs, min_sites=6).collect()}
    assert got[0].text == texts[0] and got[0].lines_removed == 0
    assert all(got[i].text == texts[i].split("\n", 1)[1] and got[i].lines_removed == 1 for i in range(1, 30))
    assert (got[30].text, got[31].text, got[32].text) == (None, "", "")
    assert all(r.lines_removed == 0 for r in boilerplate.without_boilerplate(docs, min_sites=7).collect())


def test_boilerplate_removes_short_and_unspaced_lines(spark):
    everywhere, some, chinese = "All rights reserved.", "Read more", "版权所有未经许可不得转载"
    texts = [f"own text {i}\n{everywhere}\n}}\n\r\n{some if i < 7 else ''}\n{chinese if i < 5 else ''}" for i in range(10)]
    docs = docs_of(spark, texts, list("abcdefghij"))
    got = {r.doc_id: r for r in boilerplate.without_boilerplate(docs).collect()}
    assert got[0].text == texts[0]
    for i in range(1, 10):
        assert got[i].text == texts[i].replace(f"{everywhere}\n", "").replace(f"\n{chinese}", "")
        assert got[i].lines_removed == (2 if i < 5 else 1)


def test_shards_are_equal_and_hold_the_same_mixture(spark):
    docs = docs_of(spark, [None, "", "ü"] + ["same"] * 300 + ["x" * i for i in range(100)], ["hot"] * 6 + ["b", None, "c"])
    rows = sharding.proportional_shards(docs, 8).collect()
    slots, mixture = defaultdict(list), defaultdict(lambda: [0] * 8)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert len({r.doc_id for r in rows}) == len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(m) - min(m) <= 2 for m in mixture.values())
    first = {r.doc_id: (r.size, r.text_crc32) for r in rows}
    assert first[0] == first[1] == (1, 0) and first[2] == (3, zlib.crc32("ü".encode()))
    assert sorted(rows) == sorted(sharding.proportional_shards(docs.repartition(5), 8).collect())
    assert sharding.proportional_shards(docs.limit(0), 8).count() == 0


def test_secrets_equal_python_regexes(spark):
    # All credentials are made up for the test.
    key = "AKIA" + "Q7" * 9
    texts = [None, "", f'é😀 password = "hunter2!"; token:abc; API-key: none, apikey=abcdef {key}', "ab12" * 8, f"secret={'0f' * 14} {key}",
             "password=token:abcdefgh", "token=" * 40 + "abcdef"] + [f"passwd: {'e1' * 12}"] * 9
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rows = secrets.find_secrets(docs_of(spark, texts, list("abcd")), example_owners=4).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s["rank"], s.end) for s in r.secrets] == sorted(want)
        assert all(s.live == (r.doc_id < 7) for s in r.secrets)


def test_top_k_equals_brute_force_with_ties_and_unusable_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(700, 12)).astype("float32")]
    vectors[10:40] = [vectors[10]] * 30
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, id string")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(df, df.where("vec_id % 10 = 0")).collect()}
    whole = np.floor(np.array(vectors, "float64") * 256).astype(int)
    want = {}
    for q in range(0, 700, 10):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    monkeypatch.setattr(topk, "SHARD_CELLS", 2000)  # many shards and blocks
    monkeypatch.setattr(topk, "BLOCK_CELLS", 300)
    split = topk.top_k(df, df.where("vec_id % 10 = 0")).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in split} == want
    few = topk.top_k(df.where("vec_id < 3"), df.where("vec_id < 1")).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


def test_decontamination_finds_items_and_leaves_other_documents(spark):
    rng = random.Random(4)
    items = [f"What did the {prose(rng, 25)} mean? It was {prose(rng, 3)}." for _ in range(70)]
    texts = [prose(rng, 400) for _ in range(30)] + [None, ""]
    for i in range(12):
        texts[i] += f"\n{items[i].upper() if i % 2 else items[i]} {prose(rng, 90)}"
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, ""])], "item_id long, text string")
    docs = docs_of(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, table).collect()} == {(i, i) for i in range(12)}
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, table).collect()) == list(range(12, 32))
    assert decontamination.contaminated(docs, table.limit(0)).count() == 0


def test_licenses_are_found_anywhere_and_only_there(spark):
    rng = random.Random(5)
    mit, gpl = LICENSE_NOTICES["MIT"][2], LICENSE_NOTICES["GPL-3.0"][0]
    texts = [f"{prose(rng, n)} {mit.lower()} {prose(rng, 40)} {gpl}." for n in range(0, 40)] + [prose(rng, 500), None, "", "MIT", gpl]
    got = defaultdict(set)
    for r in licenses.find_licenses(docs_of(spark, texts), LICENSE_NOTICES).collect():
        got[r.doc_id].add(r.license)
    assert got == {**{i: {"MIT", "GPL-3.0"} for i in range(40)}, 44: {"GPL-3.0"}}


def test_licenses_of_a_dual_licensed_text_are_both_found():
    index, rng = licenses.NoticeIndex(LICENSE_NOTICES), random.Random(9)
    apache, mit = LICENSE_NOTICES["Apache-2.0"][0], LICENSE_NOTICES["MIT"][2].replace("sublicense", "sub-license")
    for n in range(0, 130, 7):
        assert set(index.find(f"{prose(rng, n)} {apache} or: {mit}", 0.8)) == {"Apache-2.0", "MIT"}


def test_every_license_notice_is_told_apart_from_its_relatives():
    index, rng = licenses.NoticeIndex(LICENSE_NOTICES), random.Random(10)
    for name, notices in LICENSE_NOTICES.items():
        for notice in notices:
            assert set(index.find(f"{prose(rng, 30)} {notice}. {prose(rng, 30)}", 0.8)) == {name}
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
              "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    for name, word in (("AGPL-3.0", "Affero"), ("LGPL-3.0", "Lesser"), ("GPL-3.0", "")):
        assert set(index.find(header.format(word), 0.8)) == {name}


def test_main_text_of_a_page():
    page = """<!doctype html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=/a>Menu</a></ul></nav>
      <div class="ad">Buy this now, it is cheap and good and long enough to look like text.</div><!-- <p>no</p> -->
      <article><h1>Head &amp; tail</h1><p><b>Bold start.<br><p>First   part
      of it.</p><p>Second &eacute;&#33;</p></article><div id="comments"><p>A long comment by a reader who has much to say here.</p></div>
      <footer>&copy; Site</footer>"""
    assert extraction.main_text(page) == "Head & tail\n\nBold start.\n\nFirst part of it.\n\nSecond é!"
    assert [extraction.main_text(t) for t in (None, "", "<p", "<div></div>", "<!--", "plain")] == ["", "", "", "", "", "plain"]


def test_main_text_keeps_all_sections_of_an_article_and_no_unmarked_links():
    p = lambda name, n: f"<p>{name} {'word ' * n}</p>"
    links = "<div class=x>" + "<div><a href=/>Another page of this site</a></div>" * 9 + "</div>"
    body = f"<h1>Title</h1>{p('lead', 30)}<section><h2>One</h2>{p('a', 50) * 5}</section><section>{p('last', 20)}</section>"
    for page in (f"<body>{links}<div><article>{body}</article></div>{links}", f"<body>{links}<div>{body}</div>{links}"):
        blocks = extraction.main_text(page).split("\n\n")
        assert [b.split()[0] for b in blocks] == ["Title", "lead", "One", *"aaaaa", "last"]


@pytest.mark.parametrize("container", ['form id="page"', 'div class="content has-sidebar"', 'div id="main" class="no-sidebar"', 'div id="social-policy"'])
def test_main_text_keeps_articles_in_forms_and_marked_containers(container):
    end = f"</{container.split()[0]}>"
    prose = "".join(f"<p>{k} {'word ' * 30}</p>" for k in "abc")
    aside = f'<div class="ad">Buy this</div><div id="comments"><h3>Replies</h3><p>{"I think so. " * 20}</p></div><form>Your mail <input></form>'
    for body in (f"<article><h1>Title</h1>{prose}</article>", f"<h1>Title</h1><div>{prose}</div>", f"<div><h2>Title</h2>{prose * 2}</div>"):
        for page in (f"<body><{container}>{body}{aside}{end}", f"<body><{container}>{body}{end}{aside}"):
            blocks = extraction.main_text(page).split("\n\n")
            assert [b.split()[0] for b in blocks] == ["Title", *"abcabc"[:len(blocks) - 1]] and len(blocks) >= 4


def test_main_text_keeps_sparse_parts_of_pages_without_an_article_element():
    menu = "<div>" + "<div><a href=/>Another page</a></div>" * 9 + "</div>"
    items = "".join(f"<li>item {k}</li>" for k in range(10))
    page = f"<body>{menu}<div><div><h2>Title</h2></div><div>{f'<p>{"word " * 100}</p>' * 6}</div><div><ul>{items}</ul></div></div>{menu}<div>The end</div>"
    blocks = extraction.main_text(page).split("\n\n")
    assert blocks[0] == "Title" and blocks[7:17] == [f"item {k}" for k in range(10)] and blocks[-1] == "The end"


def test_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", None, "old"), (None, None, "<p>Hi</p>", None)], "page_id long, url string, html string, text string")
    got = sorted(extraction.extract_main_text(pages).collect(), key=lambda r: r.n_chars)
    assert [tuple(r) for r in got] == [(1, "u", "", 0), (None, None, "Hi", 2)]


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    texts = [None, "", "<|endoftext|> It's KÅΣ.\x02 \x1c\x85x"] + [prose(rng, rng.randrange(1, 60)) for _ in range(300)] + [prose(rng, 700)]
    rows = packing.pack_documents(docs_of(spark, texts), TOKENIZER, capacity=128).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        want = [(k, at, len(ids[at:at + 128]), zlib.crc32(np.array(ids[at:at + 128], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 128))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i]] == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.02 * -(-sum(r.length for r in rows) // 128) + 1
    assert packing.pack_documents(docs_of(spark, []), TOKENIZER).count() == 0


def test_crossover_keeps_every_item_once():
    rng = random.Random(7)
    sizes = [rng.randrange(1, 90) for _ in range(80)]
    a = packing.best_fit(list(range(80)), sizes, 100, [])
    b = packing.best_fit(rng.sample(range(80), 80), sizes, 100, [[i] for i in ()])
    child = packing.crossover(a, b[::-1], sizes, 100, rng)
    assert sorted(i for bin_ in child for i in bin_) == list(range(80)) and all(sum(sizes[i] for i in bin_) <= 100 for bin_ in child)


def test_toxicity_separates_held_out_texts(spark):
    # Insults and texts are made up for the test.
    rng = random.Random(8)
    texts, labels = [None, ""], [0, None]
    for i in range(500):
        toxic = i % 4 == 0
        words = prose(rng, rng.randrange(20, 80)).split()
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "SCUM", "zorgul" + rng.choice("abcdef")]))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    docs = docs_of(spark, texts)
    table = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, table.where("doc_id % 3 <> 0"))
    scores = {r.doc_id: r.score for r in model.score(docs).collect()}
    held = [i for i in range(3, len(texts), 3)]
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert np.mean([(scores[i] >= 0.3) == bool(labels[i]) for i in held]) >= 0.95
    assert toxicity.fit_toxicity(docs, table.limit(0)).score(docs).agg(F.max("score")).first()[0] == 0.0


def test_digest_of_secret_spans(spark, scratch):
    from codesync.llm import queries

    docs_of(spark, ["token=abcdefg", None]).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.secret_spans(spark, scratch).collect()}
    assert (rows[0].spans, rows[0].n_assign, rows[0].n_hex) == ("assign:0:13", 1, 0)
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:0:13").hexdigest() and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_credentials_are_found_by_their_form(spark, scratch):
    from codesync.llm import queries

    # All credentials are made up for the test.
    issued, copied = "ghp_" + "Ab3" * 12, "ghp_" + "Xy7" * 12
    block = "-----BEGIN RSA PRIVATE KEY-----\n" + "MIIq+Z/x\n" * 12 + "-----END RSA PRIVATE KEY-----"
    texts = [f"use {issued} here", f"a\n{block}", f"token={issued}", *[f"see {copied}"] * 3]
    docs_of(spark, texts, list("abcdef")).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.secret_spans(spark, scratch).collect()}
    assert [rows[i].spans for i in range(6)] == ["issued:4:44", f"private_key:2:{2 + len(block)}", "assign:0:46", "", "", ""]
    assert [rows[i].n_assign for i in range(3)] == [0, 0, 1] and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()


PROSE = f"<p>{'A long sentence of the article. ' * 12}</p>"


@pytest.mark.parametrize("page, first, last", [
    (f"<main><header><h1>Title</h1></header>{PROSE * 4}</main>", "Title", "article."),
    (f"<div><header><h1>Title</h1></header><div>{PROSE * 4}</div></div>", "Title", "article."),
    (f"<header><h1>Site</h1></header><div><h2>Title</h2>{PROSE * 4}</div>", "Title", "article."),
    (f"<article>{PROSE * 4}<section class='social-history'><p>Short past.</p></section><div class='social-links'>Follow</div></article>", "A", "past."),
    (f"<article><p><a title='a > b' href=\"x>y\">Link</a></p>{PROSE}<p title=\"open>Still here.</p></article>", "Link", "here."),
    (f"<div>{PROSE * 4}</div><div>© 2024 Example. All rights reserved.</div><div>Do you accept cookies?</div>", "A", "article."),
])
def test_main_text_from_headline_to_last_sentence(page, first, last):
    words = extraction.main_text(page).split()
    assert words[0] == first and words[-1] == last


def test_the_densest_subtree_decides_which_part_is_the_article():
    slogans, story = "<div><div>Buy one</div><div>Get two</div></div>", f"<div><h2>Title</h2>{PROSE * 4}</div>"
    assert "Buy one" not in extraction.main_text(slogans + story)
    sparse = "<div><h2>Title</h2><p>Short.</p></div>"
    assert "Buy one" in extraction.main_text(slogans.replace("one", "one " * 50) + sparse)


@pytest.mark.parametrize("part", ["<div>x</b></span></section>", "<div><p>a", "<div class=ad>x", "<a 'x' ", "</li></td></div>"])
def test_broken_pages_take_time_in_line_with_their_length(part):
    def seconds(n):
        start = time.process_time()
        extraction.main_text(part * n)
        return time.process_time() - start

    assert seconds(32_000) < 12 * seconds(8_000) + 0.2


def test_evolution_packs_better_than_best_fit():
    """Triples that fill their bins exactly, which best-fit breaks up."""
    rng, better = random.Random(1), 0
    for seed in range(10):
        sizes = []
        for _ in range(10):
            a, b = rng.randrange(250, 450), rng.randrange(250, 300)
            sizes += [a, b, 1000 - a - b]
        evolved = packing.evolve(sizes, 1000, seed)
        assert sorted(i for b in evolved for i in b) == list(range(30)) and all(sum(sizes[i] for i in b) <= 1000 for b in evolved)
        better += len(evolved) < len(packing.best_fit(list(range(30)), sizes, 1000, []))
    assert better > 0
