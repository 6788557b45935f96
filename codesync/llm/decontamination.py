"""Find benchmark items inside training documents with a BM25 index of the items."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.storage import stored
from codesync.llm.words import words_of

K1, B = 1.2, 0.75
#: Items whose highest term weights one entry of the block-max table bounds.
BLOCK = 4
#: Items of one index, and indexes that a task builds and searches in one scan of the documents.
INDEX_ITEMS, SCAN_INDEXES = 1024, 16
SHINGLE = 5


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class ItemIndex:
    """BM25 weights of benchmark items, scaled so that every item scores 1 against itself.

    A passage scores the sum of an item's weights for the distinct words that it holds. ``block_highest`` has each
    word's largest weight in each block of items; blocks that cannot reach the threshold by these are passed over.
    """

    def __init__(self, items: Iterable[tuple[object, str, str]]) -> None:
        self.names, self.questions, self.answers, counts = [], [], [], []
        for name, question, answer in items:
            q, a = words_of(question), words_of(answer)
            if q or a:
                self.names.append(name)
                self.questions.append(_shingles(q or a))
                self.answers.append(set(a))
                counts.append(Counter(q + a))
        self.longest = max((sum(c.values()) for c in counts), default=1)
        held = Counter(w for c in counts for w in c)
        self.terms = {w: k for k, w in enumerate(held)}
        mean = sum(sum(c.values()) for c in counts) / max(1, len(counts))
        n, blocks = len(counts), -(-len(counts) // BLOCK)
        # The last row is for words that no item has.
        self.block_highest = np.zeros((len(held) + 1, blocks), np.float32)
        owners, terms, weights = [], [], []
        for i, c in enumerate(counts):
            norm = K1 * (1 - B + B * sum(c.values()) / mean)
            raw = np.array([np.log(1 + (n - held[w] + 0.5) / (held[w] + 0.5)) * f * (K1 + 1) / (f + norm) for w, f in c.items()])
            owners.append(np.full(len(c), i % BLOCK))
            terms.append(np.array([self.terms[w] for w in c]))
            weights.append(raw / raw.sum())
            np.maximum.at(self.block_highest[:, i // BLOCK], terms[-1], weights[-1].astype(np.float32))
        #: Postings of each block: item in the block, term, weight.
        self.blocks = [tuple(np.concatenate(x[k:k + BLOCK]) for x in (owners, terms, weights)) for k in range(0, n, BLOCK)]

    def search(self, words: list[bytes], least_score: float) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, start, end) for each passage of ``words`` and each item that scores ``least_score`` or more.

        Passages are twice as long as the longest item and overlap by half, so every item lies whole in one of them.
        """
        if not words or not self.names:
            return
        size, half = len(self.terms) + 1, self.longest
        ids = np.fromiter(map(self.terms.get, words, repeat(size - 1)), np.int64, len(words))
        # Distinct known words of each half passage, by half passage.
        distinct = np.unique(np.arange(len(ids)) // half * size + ids)
        of, terms = np.divmod(distinct, size)
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        sums = np.add.reduceat(self.block_highest[terms], starts)
        sums[:-1] += sums[1:]
        there = np.zeros(size)
        for k, b in np.argwhere(sums >= least_score - 1e-4).tolist():  # the bounds are rounded
            owners, postings, weights = self.blocks[b]
            passage = ids[k * half:(k + 2) * half]
            there[passage] = 1
            there[-1] = 0
            scores = np.bincount(owners, there[postings] * weights)
            there[passage] = 0
            for i in np.flatnonzero(scores >= least_score).tolist():
                yield b * BLOCK + i, float(scores[i]), k * half, min((k + 2) * half, len(ids))

    def overlaps(self, item: int, passage: list[bytes]) -> tuple[float, float]:
        """Shares of the item's question shingles and of its answer's words in ``passage``; 1 for an empty answer."""
        question, answer = self.questions[item], self.answers[item]
        size = len(next(iter(question)))
        there = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
        return len(question & there) / len(question), len(answer & set(passage)) / len(answer) if answer else 1.0


def split_answer(text: str | None) -> tuple[str, str]:
    """Question and answer of an item that has one text: its last sentence is the answer if others come before it."""
    parts = re.split(r"(?<=[.!?])\s+|\n+", (text or "").strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (parts[0], "")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", least_score: float = 0.6, least_question: float = 0.8,
                 least_answer: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Every passage of every document queries the index, in which an item scores 1 against itself; items scoring
    ``least_score`` are kept if the passage has ``least_question`` of the question's shingles of five words (shorter
    questions: all words in a row) and ``least_answer`` of the answer's words. One scan of the documents serves some 8,000
    items; tasks build their indexes from the items' texts.

    Returns one row per pair: id, item_id, score, question_overlap, answer_overlap, from the item's best passage. Null
    and empty texts, and items without words, match nothing; ids of any kind, null ones too, pass through.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kinds = [texts.schema["id"].dataType.simpleString(), chosen.schema["item"].dataType.simpleString()]
    indexes = max(1, -(-items.count() // (INDEX_ITEMS // 2)))
    scans, found = -(-indexes // SCAN_INDEXES), None
    for scan in range(scans):
        index = F.pmod(F.xxhash64("item", "text"), F.lit(indexes))
        rows: dict[int, list[tuple]] = {}
        for r in chosen.withColumn("index", index).where(F.col("index") % scans == scan).collect():
            rows.setdefault(r["index"], []).append((r["item"], *split_answer(r["text"])))
        given = docs.sparkSession.sparkContext.broadcast(list(rows.values()))
        pairs = _search(texts, given, kinds, (least_score, least_question, least_answer))
        if scans > 1:  # the driver holds the items of one scan at a time
            pairs = stored(pairs, "contaminated")
            given.destroy()
        found = pairs if found is None else found.unionByName(pairs)
    return found.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "score", "question_overlap", "answer_overlap")


def _search(texts: DataFrame, given, kinds: list[str], least: tuple[float, float, float]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [ItemIndex(rows) for rows in given.value]
        for batch in batches:
            of, hits = [], []
            for k, text in enumerate(batch["text"]):
                words = words_of(text.as_py())
                for items in indexes:
                    best: dict[int, tuple[float, float, float]] = {}
                    for i, score, start, end in items.search(words, least[0]):
                        question, answer = items.overlaps(i, words[start:end])
                        if question >= least[1] and answer >= least[2]:
                            best[i] = max(best.get(i, (0.0, 0.0, 0.0)), (score, question, answer))
                    of += [k] * len(best)
                    hits += [(items.names[i], *x) for i, x in best.items()]
            if hits:
                item, score, question, answer = zip(*hits)
                yield pa.RecordBatch.from_pydict({"id": batch["id"].take(pa.array(of)), "item": pa.array(item), "score": score,
                                                  "question_overlap": question, "answer_overlap": answer})

    return texts.mapInArrow(search, f"id {kinds[0]}, item {kinds[1]}, score double, question_overlap double, answer_overlap double")


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the documents that contain a benchmark item, with all rows of their ids; rows without an id stay.

    The ids are stored first: Spark then knows their number, and moves no texts to drop a few rows.
    """
    return docs.join(stored(contaminated(docs, items, id_col, text_col).select(id_col).distinct(), "contaminated-ids"), id_col, "left_anti")
