"""The trie of shared beginnings of conversations, from padded matrices of turn ids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.storage import stored

#: Turns that one shard of conversations holds on average.
SHARD_TURNS = 400_000
#: Columns of one padded matrix; longer conversations are sorted block by block.
WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"

TURNS = "array<struct<a:long,b:long>>"
CELL = {"members": "long", "conv_id": "long", "words": "long", "children": "long", "leaves": "long", "saved": "long"}
CELLS = f"array<struct<{','.join(f'{c}:{t}' for c, t in CELL.items())},ends:string>>"
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SHARD_ROWS = f"kind string, {', '.join(f'{c} long' for c in NODE[:-1])}, ends_sha256 string, turns {TURNS}, cells {CELLS}"


def _as_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turns' 128-bit ids and word counts, in order; texts go no further."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("turn"), role, text).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    listed = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    if conversations is not None:
        alone = conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(listed.schema["t"].dataType).alias("t"))
        listed = listed.unionByName(alone)
    ordered = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["a"], t["b"])).cast(TURNS).alias("turns"),
                          F.col("t.words").alias("words"))


def _digests(sequences: DataFrame) -> DataFrame:
    """Per distinct sequence of turns: its least conv_id, how many conversations have it, and the hash of their ids.

    Ids are joined in runs of at most 65,536 before they meet, so the one task that hashes a common sequence streams
    a few long texts and holds none of them.
    """
    runs = (sequences.select("conv_id", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit("all"), "turns").alias("b"))
            .groupBy("a", "b", F.shiftright("conv_id", 16).alias("run"))
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("members"),
                 F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, done = None, []
        for batch in batches:
            for a, b, first, members, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id", "members", "ids"))):
                if (a, b) == key:
                    done[-1][1] += members
                    done[-1][2].update(b"," + ids.encode())
                else:
                    key = a, b
                    done.append([first, members, hashlib.sha256(ids.encode())])
            if len(done) > 1:
                yield named(done[:-1])
                del done[:-1]
        if done:
            yield named(done)

    def named(done: list) -> pa.RecordBatch:
        first, members, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(members, pa.int64()),
                                           pa.array([d.hexdigest() for d in digests])], ["conv_id", "members", "ends"])

    return (runs.repartition("a", "b").sortWithinPartitions("a", "b", "run")
            .mapInArrow(digest, "conv_id long, members long, ends string"))


def lexical_order(a: np.ndarray, b: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Order of ragged rows of turn ids (``length`` values from ``at`` on); a row comes before those that continue it.

    The deepest columns are sorted first, each block padded to a matrix and sorted stably with ``numpy.lexsort``.
    """
    a, b = (np.append(x, np.iinfo(np.int64).min) for x in (a, b))  # the last value pads
    order = np.arange(len(at))
    for first in reversed(range(0, int(length.max(initial=0)), WIDTH)):
        longer = length[order] > first
        rows = order[longer]
        column = first + np.arange(WIDTH)
        matrix = np.where(column < length[rows, None], at[rows, None] + column, -1)
        keys = [x[matrix[:, c]] for c in reversed(range(WIDTH)) for x in (b, a)]
        order = np.concatenate([order[~longer], rows[np.lexsort(keys)]])
    return order


class Shard:
    """The trie over a run of neighbouring rows.

    A row is a path of ``turns`` with a cell for every depth from the root on: what is known of the node there.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.turns, cells = rows["turns"].combine_chunks(), rows["cells"].combine_chunks().flatten()
        ids = self.turns.flatten()
        self.a, self.b = (ids.field(c).to_numpy(zero_copy_only=False) for c in ("a", "b"))
        self.length = np.asarray(self.turns.value_lengths()).astype(np.int64)
        self.at = np.cumsum(self.length) - self.length
        self.cell_at = self.at + np.arange(len(self.length))
        self.cell = {c: cells.field(c).to_numpy(zero_copy_only=False) for c in CELL}
        self.ends = cells.field("ends")
        self.ends_at = np.where(np.asarray(self.ends.is_valid()), np.arange(len(cells)), -1)
        self.order = lexical_order(self.a, self.b, self.at, self.length)

    def _levels(self) -> list[dict[str, np.ndarray]]:
        """Per depth: its rows in order, the node of each, where nodes start among the rows, and every node's parent."""
        alive, node = self.order, np.zeros(len(self.order), np.int64)
        levels = [{"rows": alive, "node": node, "starts": np.zeros(1, np.int64), "parent": np.zeros(1, np.int64)}]
        for depth in range(1, int(self.length.max(initial=0)) + 1):
            longer = self.length[alive] >= depth
            alive, above = alive[longer], node[longer]
            at = self.at[alive] + depth - 1
            # A node starts where this column or, by the node above, any earlier one changes.
            change = np.ones(len(alive), bool)
            change[1:] = (above[1:] != above[:-1]) | (self.a[at[1:]] != self.a[at[:-1]]) | (self.b[at[1:]] != self.b[at[:-1]])
            starts, node = np.flatnonzero(change), np.cumsum(change) - 1
            levels.append({"rows": alive, "node": node, "starts": starts, "parent": above[starts]})
        return levels

    def nodes(self, last: bool) -> list[dict[str, np.ndarray]]:
        """All nodes, per depth, with their sums over members and finished children.

        Those of the first and the last row may go on in a neighbouring shard: unless this is the ``last`` round they
        stay ``open``, and their parents do not count them yet.
        """
        levels, below = self._levels(), None
        for depth, n in reversed(list(enumerate(levels))):
            n["cells"] = self.cell_at[n["rows"]] + depth
            n |= {c: np.add.reduceat(self.cell[c][n["cells"]], n["starts"]) for c in ("members", "children", "leaves", "saved")}
            n["conv_id"] = np.minimum.reduceat(self.cell["conv_id"][n["cells"]], n["starts"])
            n["ends"] = np.maximum.reduceat(self.ends_at[n["cells"]], n["starts"])
            n["words"] = self.cell["words"][n["cells"][n["starts"]]]
            if below is not None:
                done = ~below["open"]
                for c, add in (("children", 1), ("leaves", below["leaves"][done]), ("saved", below["saved"][done])):
                    np.add.at(n[c], below["parent"][done], add)
            n["open"] = np.zeros(len(n["starts"]), bool)
            if not last:
                n["open"][n["node"][np.isin(n["rows"], self.order[[0, -1]])]] = True
            n["leaves"][~n["open"] & (n["children"] == 0)] = 1
            n["saved"] += np.where(n["open"], 0, (n["members"] - 1) * n["words"])
            below = n
        return levels

    def _paths(self, levels: list[dict[str, np.ndarray]]) -> tuple[pa.Array, pa.Array]:
        """Turns and cells of the first and the last row; what both pass counts for the first one only."""
        ends = list(dict.fromkeys(self.order[[0, -1]].tolist()))
        cells: dict[str, list[int]] = {c: [] for c in (*CELL, "ends")}
        for k, row in enumerate(ends):
            for depth in range(self.length[row] + 1):
                n = levels[depth]
                node = -k  # the first node, or the last
                shared = k == 1 and n["rows"][0] == ends[0] and len(n["starts"]) == 1
                for c in cells:
                    same = c in ("conv_id", "words")
                    cells[c].append((-1 if c == "ends" else 0) if shared and not same else int(n[c][node]))
        ends_at = cells.pop("ends")
        flat = pa.StructArray.from_arrays([*(pa.array(v, pa.int64()) for v in cells.values()), self._digest(ends_at, None)],
                                          [*cells, "ends"])
        offsets = np.concatenate([[0], np.cumsum(self.length[ends] + 1)])
        return self.turns.take(pa.array(ends)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)

    def _digest(self, at: list[int] | np.ndarray, none: str | None) -> pa.Array:
        found = self.ends.take(pa.array(at, pa.int64(), mask=np.asarray(at) < 0)).cast(pa.string())
        return found.fill_null(none) if none else found

    def results(self, first: bool, last: bool) -> Iterator[dict[str, pa.Array]]:
        """Columns of finished nodes, of changed names (conv_id, depth, new name) and of the two open paths."""
        levels = self.nodes(last)
        nobody = hashlib.sha256(b"").hexdigest()
        for depth, n in enumerate(levels):
            done = ~n["open"]
            parent = levels[max(0, depth - 1)]["conv_id"][n["parent"]]
            columns = [n["conv_id"], np.full(len(done), depth), parent, n["members"], n["children"], n["leaves"], n["saved"]]
            arrays = [pa.array(c[done]) for c in columns]
            if depth == 0:
                arrays[2] = pa.nulls(int(done.sum()), pa.int64())
            yield {"kind": "node", **dict(zip(NODE, arrays)), "ends_sha256": self._digest(n["ends"][done], nobody)}
            if not first:
                old, new = self.cell["conv_id"][n["cells"]], n["conv_id"][n["node"]]
                renamed = (old != new) & (self.cell["members"][n["cells"]] > 0)
                yield {"kind": "name", "conv_id": pa.array(old[renamed]), "depth": pa.array(np.full(renamed.sum(), depth)),
                       "parent_conv_id": pa.array(new[renamed])}
        if not last:
            turns, cells = self._paths(levels)
            yield {"kind": "path", "turns": turns, "cells": cells}


def _trie_of_shards(rows: DataFrame, first: bool, last: bool) -> DataFrame:
    types = {"kind": pa.string(), **dict.fromkeys(NODE[:-1], pa.int64()), "ends_sha256": pa.string(),
             "turns": pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])),
             "cells": pa.list_(pa.struct([*((c, pa.int64()) for c in CELL), ("ends", pa.string())]))}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found) if (found := list(batches)) else []
        if len(table):
            for part in Shard(table).results(first, last):
                n = len(next(v for v in part.values() if not isinstance(v, str)))
                part["kind"] = pa.array([part["kind"]] * n, pa.string())
                yield pa.RecordBatch.from_arrays([part[c].cast(t) if c in part else pa.nulls(n, t) for c, t in types.items()],
                                                 list(types))

    return rows.mapInArrow(build, SHARD_ROWS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All distinct beginnings of conversations: one node per sequence of first turns, from the empty one (depth 0) on.

    ``turns`` holds conv_id, turn, role and text; turns are equal if role and text are, null ones counting as empty. They
    are ordered by ``turn``, null first; turns that tie have a fixed order. ``conversations`` may name further conv_ids,
    without any turn. Rows with a null conv_id belong to no conversation. No conversations give no nodes.

    Each distinct conversation becomes a row of turn ids. Shards of neighbouring rows find their nodes apart; those on
    the edges of shards go on as two rows per shard to the next round, until one shard holds them all. A conversation's
    ids, not its texts, must fit in one task.

    Returns (conv_id: least member, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256); the
    last three are the childless nodes below, the words that a shared prefix saves below, and the hash of the
    comma-joined ids of conversations that end there.
    """
    sequences = stored(_as_sequences(turns, conversations), "sequences")
    depth = F.size("turns")
    cell = lambda d: F.struct(
        F.col("members"), F.col("conv_id"), F.coalesce(F.get("words", d - 1), F.lit(0)).alias("words"),
        *[F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")], F.when(d == depth, F.col("ends")).alias("ends"))
    rows = stored(_digests(sequences).join(sequences, "conv_id").select(
        "turns", F.transform(F.sequence(F.lit(0), depth), cell).cast(CELLS).alias("cells")), "paths")
    rounds: list[DataFrame] = []
    while True:
        n, cells = rows.agg(F.count("*"), F.sum(F.size("cells"))).first()
        shards = min(-(-(cells or 0) // shard_turns), -(-n // 8))  # eight rows or more leave two
        last = shards <= 1
        spread = rows.coalesce(1) if last else rows.repartitionByRange(shards, "turns")
        rounds.append(stored(_trie_of_shards(spread, not rounds, last), "trie-round"))
        if last:
            break
        rows = rounds[-1].where("kind = 'path'").select("turns", "cells")

    names, nodes = None, None
    for found in reversed(rounds):
        some = found.where("kind = 'node'").select(*NODE)
        nodes = some if nodes is None else nodes.unionByName(some)
        renamed = found.where("kind = 'name'").select(F.col("conv_id").alias("old"), F.col("depth").alias("at"), F.col("parent_conv_id").alias("new"))
        if names is not None:
            later = names.select(F.col("old").alias("new"), "at", F.col("new").alias("newest"))
            renamed = renamed.join(later, ["new", "at"], "left").select("old", "at", F.coalesce("newest", "new").alias("new")).unionByName(names)
        names = renamed
    if len(rounds) == 1:
        return nodes
    named = nodes.join(names, (F.col("parent_conv_id") == F.col("old")) & (F.col("depth") - 1 == F.col("at")), "left")
    return named.withColumn("parent_conv_id", F.coalesce("new", "parent_conv_id")).select(*NODE)
