"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.components import connected_components
from codesync.llm.storage import stored

BITS = 64
#: Variants that one task of the search holds on average.
VARIANTS_PER_BUCKET = 250_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) UTF-8 text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[k - 1:].tolist())), np.uint64, len(starts))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Rows (id, fingerprint: long, two's complement) for every document; whole texts are read in place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b["text"].cast(pa.binary())), np.uint64, len(b))
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(add, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def flip_masks(distance: int) -> tuple[list[int], list[int]]:
    """Bit masks that carry any two fingerprints within ``distance`` to a common variant: (for all, for even parity).

    All fingerprints flip up to half the distance, rounded down. At an odd distance the parities differ, so there the
    fingerprint with an even number of set bits goes one bit further. Of the 2t + 1 differing positions on the circle
    of 64, some t + 1 in a row span at most 64 t / (2t + 1), so wider masks are not needed.
    """
    t = distance // 2
    of = lambda bits: sum(1 << b for b in bits)
    shared = [of(c) for n in range(t + 1) for c in combinations(range(BITS), n)]
    if distance % 2 == 0:
        return shared, []
    widest = BITS * t // (2 * t + 1)
    span = lambda c: BITS - max((b - a) % BITS or BITS for a, b in zip(c, c[1:] + c[:1]))
    return shared, [of(c) for c in combinations(range(BITS), t + 1) if span(c) <= widest]


def _fold(values: np.ndarray, bits: int) -> np.ndarray:
    """Checksum whose bit i is the parity of positions i, i + bits, ...: flips of a value flip the checksum alike."""
    out = np.zeros(len(values), np.int64)
    for i in range(bits):
        out |= (np.bitwise_count(values & np.uint64(sum(1 << b for b in range(i, BITS, bits)))) & 1).astype(np.int64) << i
    return out


def _links_in_bucket(prints: np.ndarray, bucket: int, bits: int, masks: list[np.ndarray]) -> pd.DataFrame:
    """Fingerprints that share a variant whose checksum is ``bucket``, each linked to the one that flipped least.

    Flips of two sharers add up to their largest possible distance, so a link to the sharer with the fewest flips is
    within the distance unless both went the extra bit; those pairs are dropped by the bit count.
    """
    need, odd = _fold(prints, bits) ^ bucket, np.bitwise_count(prints) & 1
    variants, owners, flips = [], [], []
    for extra, group in enumerate(masks):
        syndromes = _fold(group, bits)
        order = np.argsort(syndromes, kind="stable")
        group, syndromes = group[order], syndromes[order]
        own = np.flatnonzero(odd == 0) if extra else np.arange(len(prints))
        low, high = np.searchsorted(syndromes, need[own]), np.searchsorted(syndromes, need[own], side="right")
        n = high - low
        who = np.repeat(own, n)
        mask = group[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        variants.append(prints[who] ^ mask)
        owners.append(who)
        flips.append(np.bitwise_count(mask))
    variants, owners, flips = map(np.concatenate, (variants, owners, flips))
    order = np.lexsort((flips, variants))
    variants, owners = variants[order], owners[order]
    first = np.concatenate(([True], variants[1:] != variants[:-1]))[: len(variants)]
    hub = owners[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(variants) else owners
    pairs = np.unique(np.stack([hub, owners])[:, hub != owners], axis=1)
    return pd.DataFrame({"a": prints[pairs[0]], "b": prints[pairs[1]]})


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (u, v) between distinct ``fingerprint`` values that connect all pairs within ``distance`` bits.

    Meets in the middle: every fingerprint's variants within half the distance are dealt out by a checksum of the
    variant. A fingerprint is sent once to each checksum that its variants have, and the task there makes the variants
    and finds those that collide, so one row stands for many variants and large groups of copies spread out. Within a
    group of sharers each gets one link, which connects the group without listing its pairs.
    """
    n = prints.count()
    shared, further = (np.array(m, np.uint64) for m in flip_masks(distance))
    per_print = len(shared) + len(further) / 2
    bits = min(32, max(4, math.ceil(math.log2(max(1, n * per_print / VARIANTS_PER_BUCKET)))))
    to_all = np.unique(_fold(shared, bits)).tolist()
    to_even = np.unique(np.concatenate([_fold(shared, bits), _fold(further, bits)])).tolist()
    checksum = sum((F.bit_count(F.col("fingerprint").bitwiseAND(
        F.lit(int(np.uint64(sum(1 << b for b in range(i, BITS, bits))).view(np.int64))))) % 2) * (1 << i)
        for i in range(bits)).cast("long")
    steps = F.when(F.bit_count("fingerprint") % 2 == 0, F.lit(to_even)).otherwise(F.lit(to_all))
    dealt = prints.select("fingerprint", checksum.alias("own"), F.explode(steps).alias("step")).select(
        "fingerprint", F.col("own").bitwiseXOR(F.col("step")).cast("long").alias("bucket"))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy(np.int64).view(np.uint64))
        found = _links_in_bucket(values, int(key[0]), bits, [shared, further])
        near = np.bitwise_count(found["a"].to_numpy() ^ found["b"].to_numpy()) <= distance
        return pd.DataFrame({"u": found["a"].to_numpy()[near].view(np.int64), "v": found["b"].to_numpy()[near].view(np.int64)})

    return dealt.groupBy("bucket").applyInPandas(search, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    distance: int = 3) -> DataFrame:
    """Fingerprint every document and group those connected by fingerprints at most ``distance`` bits apart.

    Returns (id, fingerprint: long, component_id: least id of the group). Null and empty texts have fingerprint 0 and
    are linked like any other; rows with a null id take part, and a group of them alone has a null component. Equal
    fingerprints are searched once, so copies cost nothing beyond their own row. Other columns are not read.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    least = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(least.select("fingerprint"), distance))
    named = least.join(roots, least["fingerprint"] == roots["vertex"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    lowest = stored(named.groupBy("root").agg(F.min("least").alias("component_id")), "components")  # lets Spark split large ones
    by_print = named.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     distance: int = 3) -> DataFrame:
    """Keep of each group of near-duplicates the document with the least id; rows without an id stay."""
    groups = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    surplus = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(surplus, id_col, "left_anti")
