"""Pack tokenized documents into sequences of bounded length with a grouping genetic algorithm."""

from __future__ import annotations

import random
import sys
import types
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.storage import stored

#: Pieces that one island packs on average.
ISLAND_PIECES = 2000
#: Islands that evolve packings of the same pieces apart from each other.
ISLANDS = 2
POPULATION, GENERATIONS = 6, 12
#: Words whose ids one Python worker remembers.
KNOWN_WORDS = 1_000_000

Bins = list[list[int]]


class TokenIds:
    """Token ids of whole texts, put together from those of their words.

    Holds for tokenizers that ignore case, never join text across ASCII white space, and part letters and digits from
    the punctuation after them. Words that a text brings new are tokenized in one call, a control character between them.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        self.between = self._encode(b"\x02")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, text: bytes) -> np.ndarray:
        # This call spares the character offsets, a third of the time.
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, between: int) -> None:
        raw, at = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.known[word], at = raw[4 * at:4 * end], end + between

    def _learn(self, words: set[bytes]) -> None:
        known = self.known
        ended = {w: core for w in words if (core := w.rstrip(b".,;:!?")) != w and core[-1:].isalnum()}
        new = list((words - ended.keys() | set(ended.values()) | {w[len(core):] for w, core in ended.items()}).difference(known))
        alone = [w for w in new if b"\x02" in w or b"<" in w]  # may hold the mark between words, or a special token
        for w in alone:
            known[w] = self._encode(w).tobytes()
        letters = [w for w in new if w not in known and w.decode().isalpha()]
        ids = self._encode(b" ".join(letters))
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) == len(letters):  # a word of letters is one run of tokens, whose last one ends the word
            self._keep(letters, ids, ends + 1, 0)
        joined = [w for w in new if w not in known]
        ids = self._encode(b" \x02 ".join(joined))
        self._keep(joined, ids, np.append(np.flatnonzero(ids == self.between[0]), len(ids)), 1)
        for w, core in ended.items():
            known[w] = known[core] + known[w[len(core):]]

    def of(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of a UTF-8 text."""
        words = (text if b"<" in text else text.lower()).split()
        if new := set(words).difference(self.known):
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def _learned_ids(tokenizer_file: str) -> TokenIds:
    """The ids that this Python worker knows so far.

    Workers outlive tasks, but what is sent to them anew for every task does not; a module of the worker keeps the words
    that earlier tasks learned.
    """
    memory = sys.modules.setdefault("codesync_token_ids", types.ModuleType("codesync_token_ids")).__dict__
    if tokenizer_file not in memory:
        memory[tokenizer_file] = TokenIds(tokenizer_file)
    return memory[tokenizer_file]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity``: (id, piece, start, length, ids_crc32)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _learned_ids(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[tuple[int, ...]] = []
            for k, text in enumerate(batch["text"].cast(pa.binary())):
                ids = tokens.of(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((k, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                of, piece, start, length, crc = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(crc, pa.int64())], ["id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(items: list[int], sizes: list[int], capacity: int, bins: Bins) -> Bins:
    """Put ``items``, largest first, each into the fullest of ``bins`` that has room, else into a new one."""
    bins = [list(b) for b in bins]
    free = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(free, (sizes[i], -1))
        if at == len(free):
            bins.append([])
            room, k = capacity, len(bins) - 1
        else:
            room, k = free.pop(at)
        bins[k].append(i)
        insort(free, (room - sizes[i], k))
    return bins


def _fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones: the sum of squared fill."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(receiver: Bins, giver: Bins, sizes: list[int], capacity: int, rng: random.Random) -> Bins:
    """Inject some of the giver's best-filled bins whole, drop bins that repeat their items, best-fit the displaced."""
    ranked = sorted(giver, key=lambda b: -sum(sizes[i] for i in b))
    injected = rng.sample(ranked[: max(1, len(ranked) // 2)], max(1, len(ranked) // 4))
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in receiver:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(displaced, sizes, capacity, injected + kept)


def evolve(sizes: list[int], capacity: int, seed: int, elites: list[Bins] | None = None) -> Bins:
    """Best packing that a population reaches; it stops early at the bound that total length sets."""
    rng, least = random.Random(seed), -(-sum(sizes) // capacity)
    people = list(elites or []) or [best_fit(list(range(len(sizes))), sizes, capacity, [])]
    score = lambda bins: _fitness(bins, sizes, capacity)
    if len(min(people, key=len)) > least:
        for _ in range(POPULATION - len(people)):
            start = people[0]
            broken = set(rng.sample(range(len(start)), max(1, len(start) // 3)))
            loose = [i for k in broken for i in start[k]]
            first = rng.sample(loose, len(loose) // 4)
            seeded = [[i] for i in first]
            people.append(best_fit([i for i in loose if i not in set(first)], sizes, capacity,
                                   [b for k, b in enumerate(start) if k not in broken] + seeded))
        for _ in range(GENERATIONS):
            people.sort(key=score, reverse=True)
            if len(people[0]) <= least:
                break
            a, b = people[0], rng.choice(people[1:])
            people[-2:] = [crossover(a, b, sizes, capacity, rng), crossover(b, a, sizes, capacity, rng)]
    return max(people, key=score)


def _evolved(pieces: DataFrame, capacity: int, packings: list[str]) -> DataFrame:
    """Evolve each island of ``pieces`` (shard, island, row, length) from the packings in the named columns.

    Returns these four columns with ``bin``, ``offset`` in the bin, and ``moves``: whether the bin is one of the eighth
    that is filled least, and under 99 %.
    """

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row").reset_index(drop=True)
        sizes = group["length"].tolist()
        elites = [[b.tolist() for b in group.groupby(c).indices.values()] for c in packings]
        best = evolve(sizes, capacity, 2 * int(key[0]) + int(key[1]), elites)
        best.sort(key=lambda b: sum(sizes[i] for i in b))
        where, offset, moves = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64), np.zeros(len(group), bool)
        for k, b in enumerate(best):
            ends = np.cumsum([sizes[i] for i in b])
            where[b], offset[b] = k, ends - np.array([sizes[i] for i in b])
            moves[b] = ends[-1] < 0.99 * capacity and k <= len(best) // 8
        return group[["shard", "island", "row", "length"]].assign(bin=where, offset=offset, moves=moves)

    return pieces.groupBy("shard", "island").applyInPandas(
        pack, "shard long, island int, row long, length long, bin long, offset long, moves boolean")


def _packed(pieces: DataFrame, shards: int, capacity: int) -> DataFrame:
    """Pack ``pieces`` (row, length) shard by shard, each on several islands, and take the island with the fewest bins."""
    spread = pieces.select("row", "length", F.pmod(F.xxhash64("row", "length"), F.lit(shards)).alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    first = stored(_evolved(spread, capacity, []).drop("offset", "moves"), "island-packings")
    # Every island receives the elite packing of the one before it and goes on from both.
    guest = first.select("shard", "row", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bin").alias("guest"))
    second = stored(_evolved(first.join(guest, ["shard", "island", "row"]), capacity, ["bin", "guest"]), "island-packings")
    best = second.groupBy("shard", "island").agg(F.max("bin").alias("bins")).groupBy("shard").agg(
        F.min_by("island", F.struct("bins", "island")).alias("island"))
    return second.join(best, ["shard", "island"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as it can.

    ``tokenizer`` is the path, on every machine, of a tokenizer such as ``TokenIds`` describes. Only documents
    longer than ``capacity`` are cut. Pieces are dealt into shards; on each, islands evolve packings apart, swap elites
    and go on. Well-filled sequences stay; the pieces of the others move on to fewer shards, until one holds them all.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset): one row per piece, ``offset`` its place in the
    sequence. A null or empty text is a document of ``end_id`` alone; null and repeated ids are packed like any other.
    """
    cut = tokenized_pieces(docs, tokenizer, capacity, end_id, id_col, text_col)
    pieces = stored(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") == capacity
    placed = pieces.where(full).select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, turn = pieces.where(~full).select("row", "length"), 0
    while n := rest.count():
        shards = -(-n // ISLAND_PIECES)
        packed = _packed(rest, shards, capacity)
        stays = F.lit(True) if shards == 1 else ~F.col("moves")
        name = F.lit(turn << 58) + F.shiftleft("shard", 20) + F.col("bin")
        placed = placed.unionByName(packed.where(stays).select("row", name.alias("sequence_id"), "offset"))
        if shards == 1:
            break
        rest, turn = packed.where("moves").select("row", "length"), turn + 1
    return pieces.join(placed, "row").select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                                             "sequence_id", "offset")
