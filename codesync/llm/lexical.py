"""Ranked search for the words of a query with MaxScore, its bounds tightened by pairs of terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codesync.llm.storage import stored

#: Documents of one shard, whose postings a task holds at a time.
SHARD_DOCS = 16_384
#: Queries searched in one pass over the documents.
BLOCK_QUERIES = 10_000
#: ASCII letters and digits, A-Z lower-cased, and all bytes beyond ASCII belong to terms; the rest parts them.
_TERM_BYTES = bytes((b | 32 if 65 <= b <= 90 else b) if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order; none for a null one."""
    return (text or b"").translate(_TERM_BYTES).split()


def _index(docs: DataFrame, vocabulary: set[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document with terms: (id, n terms, and for each term of ``vocabulary`` in it its number and frequency)."""
    numbers = docs.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(sorted(vocabulary))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, other = numbers.value, len(numbers.value)
        for batch in batches:
            lengths, sizes, terms, counts = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                words = terms_of(text.as_py())
                held = Counter(map(known.get, words, repeat(other)))
                held.pop(other, None)
                lengths.append(len(words))
                sizes.append(len(held))
                terms += held.keys()
                counts += held.values()
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            out = pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])
            yield out.filter(pa.array(np.array(lengths) > 0))

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>")


@dataclass
class Query:
    """Distinct terms of a query, commonest first, and how often it has each; neighbours form pairs."""

    terms: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int], weights: np.ndarray) -> Query:
        order = sorted(counts, key=lambda t: (weights[t] * counts[t], t))
        return cls(np.array(order, np.int64), np.array([counts[t] for t in order], np.int64))

    def pairs(self) -> np.ndarray:
        even = len(self.terms) // 2 * 2
        return self.terms[:even].reshape(-1, 2)


class Postings:
    """Weighted impacts of the terms in a shard of documents, and the most that terms and pairs of them reach together."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int, pairs: np.ndarray) -> None:
        order = np.argsort(terms, kind="stable")
        damping = 75 + 25 * lengths * n_docs // n_terms
        self.ids = ids
        self.docs = np.repeat(np.arange(len(ids)), sizes)[order]
        counts, terms = counts[order], terms[order]
        self.impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * damping[self.docs]))
        self.at = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.at))
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.impacts, self.at[held])
        self.joint = self._joint(pairs)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        where = slice(self.at[term], self.at[term + 1])
        return self.docs[where], self.impacts[where]

    def _joint(self, pairs: np.ndarray) -> dict[tuple[int, int], int]:
        """For each pair (sorted by its first term) the highest sum of both impacts in one document; 0 if none has both."""
        found, first, of_first = {}, None, np.zeros(len(self.ids), np.int64)
        for a, b in pairs.tolist():
            if a != first:
                of_first[:] = 0
                docs, impacts = self.of(a)
                of_first[docs], first = impacts, a
            docs, impacts = self.of(b)
            other = of_first[docs]
            both = other > 0
            found[a, b] = int((other[both] + impacts[both]).max()) if both.any() else 0
        return found

    def reach(self, query: Query) -> np.ndarray:
        """Most that a document can score by the first 0, 1, 2, ... terms of ``query``.

        Two terms of a pair add up to no more than the better of them alone, or both where they meet.
        """
        alone = query.times * self.highest[query.terms]
        reach = np.zeros(len(alone) + 1, np.int64)
        reach[1:] = alone
        for k, (a, b) in enumerate(query.pairs().tolist()):
            together = self.joint[a, b] * int(query.times[2 * k:2 * k + 2].max())
            reach[2 * k + 2] = min(alone[2 * k] + alone[2 * k + 1], max(alone[2 * k], alone[2 * k + 1], together))
        reach[2::2] = np.cumsum(reach[2::2])
        reach[3::2] += reach[2:-1:2]
        return reach

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that score ``least`` (at least 1) or more.

        Only terms after those that cannot reach ``least`` together are essential: their postings are read in full. The
        others are looked up from the last to the first for documents that are still competitive.
        """
        reach = self.reach(query)
        essential = int(np.searchsorted(reach, least)) - 1  # the first terms that stay below, together
        scores = np.zeros(len(self.ids), np.int64)
        for term, times in zip(query.terms[essential:], query.times[essential:]):
            docs, impacts = self.of(term)
            scores[docs] += times * impacts  # a term lists a document once
        alive = np.flatnonzero((scores > 0) & (scores + reach[essential] >= least))
        for k in range(essential - 1, -1, -1):
            docs, impacts = self.of(query.terms[k])
            if len(docs) and len(alive):
                at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                scores[alive] += np.where(docs[at] == alive, query.times[k] * impacts[at], 0)
            alive = alive[scores[alive] + reach[k] >= least]
        return self.ids[alive], scores[alive]


#: Stands for a null id, which ranks after all others.
NO_ID = np.iinfo(np.int64).max


def _search(index: DataFrame, queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every partition for every query: (query, id, score)."""
    all_pairs = [q.pairs() for q in queries]
    pairs = np.unique(np.concatenate(all_pairs), axis=0) if all_pairs else np.zeros((0, 2), np.int64)
    given = index.sparkSession.sparkContext.broadcast(([(q.terms, q.times) for q in queries], weights, pairs))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SHARD_DOCS:
                yield pa.Table.from_batches(held)
                held = []
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, pairs = given.value
        queries = [Query(*q) for q in asked]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for shard in shards(batches):
            terms, counts = shard["terms"].combine_chunks(), shard["counts"].combine_chunks()
            ids = shard["id"].combine_chunks().fill_null(NO_ID).to_numpy()
            postings = Postings(ids, shard["n"].to_numpy(), np.asarray(terms.value_lengths()), terms.flatten().to_numpy(),
                                counts.flatten().to_numpy(), weights, n_docs, n_terms, pairs)
            for q, query in enumerate(queries):
                ids, scores = best[q]
                found = postings.search(query, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = (np.concatenate(x) for x in zip(best[q], found))
                order = np.lexsort((ids, -scores))[:k]
                best[q] = ids[order], scores[order]
        of = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        if len(of):
            ids, scores = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "id", "score"])

    return index.mapInArrow(search, "query long, id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each text of ``items`` the ``k`` documents that score highest for its terms, above 0.

    A document scores, for each term of the item, repeats included, the term's rarity times how often the document holds
    it, damped by its length; all whole numbers. One pass indexes the items' terms in all documents, a second one searches
    shards of this index, each with the thresholds that the shards before it in the same task reached.

    Returns (item_id, rank from 1, id: long, score), equal scores by ascending id, null ids last. Null and empty texts
    have no terms: such documents are not counted, such items find nothing. Equal rows of ``items`` are searched once;
    other texts under the same id get ranks of their own.
    """
    spark = docs.sparkSession
    asked = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks, ranked = max(1, -(-asked.count() // BLOCK_QUERIES)), None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", F.col("text").cast("binary")).collect()
        counts = [Counter(terms_of(r["text"])) for r in rows]
        vocabulary = sorted(set().union(*counts))
        index = stored(_index(docs, set(vocabulary), id_col, text_col), "postings")
        n_docs, n_terms = index.agg(F.count("*"), F.sum("n")).first()
        held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
        number = {t: i for i, t in enumerate(vocabulary)}
        queries = [Query.of({number[t]: n for t, n in c.items()}, weights) for c in counts]
        names = spark.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], "query long, name long")
        found = _search(index, queries, weights, n_docs, n_terms or 1, k).join(names, "query").select("name", "id", "score")
        ranked = found if ranked is None else ranked.unionByName(found)
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "item"), F.col("name") == F.col("query")).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias(id_col), "score")
