"""The stages that clean a corpus, on rows made up for the tests, and workers without this package."""

import os
import random
import subprocess
import sys

import pytest

import corpus_pipeline
from codesync.llm import boilerplate, decontamination

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lines_removed int"
WORDS = "amber basin cedar delta ember fjord grove harbor island juniper kettle lantern meadow nectar orchard pebble".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture()
def corpus(spark, scratch):
    """Documents of all odd kinds, labels and benchmark items in a folder."""
    rng = random.Random(2)
    item, line, copied = prose(rng, 30), "Shared line of many sites, word for word.", prose(rng, 80)
    texts = [f"{prose(rng, 60)}\n{line}" for _ in range(30)] + [copied, copied, copied + " end"] + [f"{prose(rng, 40)} {item} {prose(rng, 40)}"]
    texts += [f"vile awful scum {prose(rng, 62)} vile scum" for _ in range(30)]  # as long as the others
    rows = [(i, t, "en", f"site{i % 7}", len(t), i) for i, t in enumerate(texts)]
    rows += [(500, None, None, None, None, None), (501, "", "en", "site1", 0, 1), (None, "nobody's " + prose(rng, 20), "en", None, 9, 1), rows[3]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(34 <= i < 64)) for i in range(64)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("name, gone", [
    ("toxicity", set(range(34, 64))), ("line dedup", set()), ("near duplicates", {31}), ("benchmark decontamination", {33})])
def test_each_stage_drops_its_documents_and_keeps_columns(spark, corpus, name, gone):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, corpus)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and {None, 0, 30} <= ids
    assert gone <= {r["doc_id"] for r in docs.collect()} - ids
    assert name == "near duplicates" or {r["doc_id"] for r in docs.collect()} - ids == gone
    assert {r["lines_removed"] for r in kept.where("doc_id = 5").collect()} == {5}
    if name == "line dedup":
        assert kept.where("text like '%Shared line%'").select("doc_id").distinct().count() == 1
    assert stage(spark, docs.limit(0), corpus).count() == 0


def test_counts_of_removed_lines_replace_a_column_of_that_name(spark, corpus):
    got = boilerplate.without_boilerplate(spark.read.parquet(f"{corpus}/documents.parquet"))
    assert got.columns.count("lines_removed") == 1 and {r[0] for r in got.where("doc_id = 5").select("lines_removed").collect()} == {1}


def test_many_items_take_one_scan_or_several_with_the_same_result(spark, monkeypatch):
    rng = random.Random(7)
    items = [(i, prose(rng, 25)) for i in range(60)]
    docs = spark.createDataFrame([(i, f"{prose(rng, 50)} {t} {prose(rng, 50)}") for i, t in items[::4]], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    pairs = lambda: {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, table).collect()}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 16)
    assert pairs() == {(i, i) for i in range(0, 60, 4)}
    monkeypatch.setattr(decontamination, "SCAN_INDEXES", 2)
    assert pairs() == {(i, i) for i in range(0, 60, 4)}


def test_workers_need_no_copy_of_the_package(scratch):
    """Workers start in another folder, where only the driver finds the package."""
    script = f"""
import sys; sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))!r})
from pyspark.sql import SparkSession
from codesync.llm import decontamination, lexical, prefix_trie, quality
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "1").getOrCreate()
spark.sparkContext.setCheckpointDir({scratch!r})
docs = spark.createDataFrame([(1, "one two three four five six seven", "en")], "doc_id long, text string, lang string")
items = docs.selectExpr("doc_id AS item_id", "text")
turns = docs.selectExpr("doc_id AS conv_id", "1L AS turn", "'user' AS role", "text")
print("rows", [f.count() for f in (decontamination.contaminated(docs, items), lexical.ranked_search(docs, items), quality.quality(docs),
                                   prefix_trie.prefix_trie(turns))])
"""
    run = subprocess.run([sys.executable, "-c", script], cwd=scratch, capture_output=True, text=True,
                         env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})
    assert "rows [1, 1, 1, 2]" in run.stdout, run.stderr[-2000:]
