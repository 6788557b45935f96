"""Find license notices in documents by MinHash retrieval and exact shingle containment."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.words import words_of

SHINGLE = 5
#: Bands of one row each. A window that holds 0.8 of a notice has a fifth of its shingles in common with it at least,
#: so it misses all bands with a chance of 0.8 ** 32, under 1 in 1,000; whole notices do better.
BANDS = 32
KNOWN_WORDS = 500_000
_ODD = np.random.default_rng(11).integers(1, 2**63, BANDS + SHINGLE, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(words: list[bytes], known: _WordHashes) -> np.ndarray:
    """A hash for each run of five words; texts under five words have none."""
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    mixed = each[:n] * _ODD[BANDS]
    for k in range(1, SHINGLE):
        mixed += each[k:k + n] * _ODD[BANDS + k]
    return mixed ^ mixed >> np.uint64(29)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """(pairs, bands): least hash of each pair of neighbouring shingles under each band's permutation."""
    if len(shingles) % 2:
        shingles = np.append(shingles, shingles[-1])
    out = np.empty((len(shingles) // 2, BANDS), np.uint32)
    for at in range(0, len(out), 512):  # small enough for the processor's cache
        hashed = (shingles[2 * at:2 * at + 1024, None] * _ODD[:BANDS]).view(np.uint32)[:, 1::2]
        np.minimum(hashed[::2], hashed[1::2], out=out[at:at + 512])
    return out


class NoticeIndex:
    """MinHash bands of notices, by the size of the windows that can hold them whole."""

    def __init__(self, notices: Mapping[str, list[str]]) -> None:
        self.known = _WordHashes()
        self.notices = [(name, np.unique(shingle_hashes(words_of(t), self.known))) for name, texts in notices.items() for t in texts]
        self.levels: dict[int, tuple[np.ndarray, list[int], np.ndarray]] = {}
        by_step: dict[int, list[int]] = {}
        for k, (name, shingles) in enumerate(self.notices):
            if not len(shingles):
                raise ValueError(f"a notice of {name} has under {SHINGLE} words")
            step = 2
            while step + 1 < len(shingles):  # windows of two steps hold any run of step + 1 shingles
                step *= 2
            by_step.setdefault(step, []).append(k)
        for step, members in by_step.items():
            bands = np.array([[int((self.notices[k][1] * a >> np.uint64(32)).min()) for a in _ODD[:BANDS]] for k in members], np.uint32)
            maybe = np.zeros(1 << 20, bool)
            maybe[bands >> 12] = True
            self.levels[step] = (bands, members, maybe)

    def find(self, text: str | None, least: float) -> dict[str, tuple[float, int]]:
        """By license: the highest containment of one of its notices, and the word at which the passage around it starts."""
        shingles = shingle_hashes(words_of(text), self.known)
        hits: list[tuple[int, float, str, int, np.ndarray]] = []
        if not len(shingles):
            return {}
        minima, step, top = _minima(shingles), 2, max(self.levels)
        while True:
            if step in self.levels:
                bands, members, maybe = self.levels[step]
                windows = np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima
                for w in np.unique(np.flatnonzero(maybe[windows >> 12]) // BANDS).tolist():
                    for m in np.flatnonzero((bands == windows[w]).any(axis=1)).tolist():
                        name, notice = self.notices[members[m]]
                        window = shingles[w * step:(w + 2) * step]
                        held = float(np.isin(notice, window).mean())
                        if held >= least:
                            hits.append((round(held * len(notice)), held, name, w * step, w * step + np.flatnonzero(np.isin(window, notice))))
            if step >= top:
                break
            if len(minima) % 2:
                minima = np.vstack([minima, minima[-1:]])
            minima, step = np.minimum(minima[::2], minima[1::2]), step * 2
        return _best_of_each_passage(hits, len(shingles)) if hits else {}


def _best_of_each_passage(hits: list[tuple[int, float, str, int, np.ndarray]], size: int) -> dict[str, tuple[float, int]]:
    """By license: containment and start of its best hit that does not rest on mostly the same words as a better license's.

    Notices that differ in a word, or continue one another, match the same passage; the one that explains most of it
    stands. Hits are (shingles in common, containment, license, start, places of these shingles); equal ones all stand.
    """
    found: dict[str, tuple[float, int]] = {}
    ids = {name: k for k, name in enumerate(sorted({h[2] for h in hits}), 1)}
    owner = np.zeros(size, np.int32)
    for _, equals in groupby(sorted(hits, key=lambda h: h[:2], reverse=True), key=lambda h: h[:2]):
        stand = []
        for _, held, name, start, places in equals:
            owners = owner[places]
            if 2 * np.count_nonzero((owners != 0) & (owners != ids[name])) <= len(places):
                stand.append((name, places))
                if held > found.get(name, (0.0,))[0]:
                    found[name] = (held, start)
        for name, places in stand:
            owner[places[owner[places] == 0]] = ids[name]
    return found


def find_licenses(docs: DataFrame, notices: Mapping[str, list[str]], id_col: str = "doc_id", text_col: str = "text",
                  least_containment: float = 0.8) -> DataFrame:
    """License notices that documents hold, wherever they stand in the text.

    Windows that overlap by half, in sizes that fit the notices, retrieve notices by MinHash bands; a notice counts if
    the window holds ``least_containment`` of its shingles of five words, unless another license explains more of the same
    words. ``notices`` maps a license to its texts, of
    five words or more each; they travel with the job, so they are a list that people keep, not a growing table.

    Returns one row per document and license: id, license, containment, near_word (where the best window starts).
    Null, empty and shorter texts have none; ids of any kind pass through.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for b in batches:
            rows = [(k, name, *hit) for k, text in enumerate(b["text"]) for name, hit in index.find(text.as_py(), least_containment).items()]
            if rows:
                of, name, held, word = zip(*rows)
                yield pa.RecordBatch.from_arrays([b["id"].take(pa.array(of)), pa.array(name), pa.array(held), pa.array(word, pa.int64())],
                                                 ["id", "license", "containment", "near_word"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(scan, f"id {kind}, license string, containment double, near_word long")
    return found.withColumnRenamed("id", id_col)
