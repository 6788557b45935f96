"""Quality of texts: plain counts, and how far their characters and common words stray from their language."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.storage import stored

#: Kinds of characters: lower-case and capital letters, digits, white space, marks of prose, symbols, other ASCII, the rest.
LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL, OTHER, BEYOND = range(8)
SYMBOLS, MARKS = b"#*$%&|<>", b".,;:!?'\"()-"


def _kind(byte: int) -> int:
    """Kind of the character that a UTF-8 byte begins; the bytes that continue one come last, outside the kinds."""
    if byte > 127:
        return BEYOND if byte >= 192 else BEYOND + 1
    tests = ((SPACE, b" \t\n\r\x0b\f"), (SYMBOL, SYMBOLS), (MARK, MARKS))
    letter = chr(byte)
    return next((k for k, group in tests if byte in group),
                LOWER if letter.islower() else UPPER if letter.isupper() else DIGIT if letter.isdigit() else OTHER)


KIND_OF = np.array([_kind(b) for b in range(256)], np.uint8)

#: A word is common in a language if it makes up this share of its words.
COMMON = 0.002
#: Languages need this share of all words to get a reference.
LEAST_LANGUAGE = 0.001
#: Groups of texts whose median makes a reference, so that many copies of a text cannot bend it.
GROUPS = 15
#: Words counted before a task hands its common ones on.
CHUNK_WORDS = 1_000_000


def characters(text: bytes) -> np.ndarray:
    """How many characters of each kind a text has."""
    counts = np.zeros(BEYOND + 2, np.int64)
    for at in range(0, len(text), 1 << 22):  # bounds the memory of very long texts
        counts += np.bincount(KIND_OF[np.frombuffer(text[at:at + (1 << 22)], np.uint8)], minlength=BEYOND + 2)
    return counts[:BEYOND + 1]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text, the first one included.

    Runs are numbered by doubling: equal numbers of two shorter runs make equal longer ones.
    """
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    runs, size = ids, 1
    while size < window:
        step = min(size, window - size)  # the second run may overlap the first
        _, runs = np.unique(runs[:-step] * (int(runs.max()) + 1) + runs[step:], return_inverse=True)
        size += step
    twice = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(runs)] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _common_words(texts: DataFrame) -> dict[str, list[bytes]]:
    """Per language all words that may be common in it, lower-cased: at most a few hundred each.

    A common word makes up nearly its share in some part of the texts. Tasks therefore pass on only words with a
    quarter of the share among a million words, and those that cannot reach three quarters in all are dropped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def frequent(languages: list[str]) -> pa.RecordBatch:
            rows = []
            for language in languages:
                total = held[language].total()
                rows.append((language, b"", total))  # no word is empty
                rows += [(language, w, n) for w, n in held.pop(language).items() if n >= COMMON / 4 * total]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["language", "word", "n"])

        size: Counter = Counter()
        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"].cast(pa.binary())):
                words = (text.as_py() or b"").lower().split()
                held.setdefault(language, Counter()).update(words)
                size[language] += len(words)
            if full := [g for g in size if size[g] > CHUNK_WORDS]:
                yield frequent(full)
                for language in full:
                    del size[language]
            elif len(held) > 1000:  # many rare languages
                yield frequent(list(held))
                size.clear()
        if held:
            yield frequent(list(held))

    counts = texts.where("language is not null").mapInArrow(count, "language string, word binary, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "frequent-words")
    totals = counts.where("word = X''").select("language", F.col("n").alias("total"))
    least = LEAST_LANGUAGE * (totals.agg(F.sum("total")).first()[0] or 0)
    words = counts.where("word != X''").join(totals.where(F.col("total") > least), "language").where(
        F.col("n") >= 0.75 * COMMON * F.col("total"))
    return {r["language"]: sorted(map(bytes, r["words"])) for r in words.groupBy("language").agg(F.collect_list("word").alias("words")).collect()}


def _measured(texts: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Counts of every text, its histograms of characters and of common words, and the group that it falls into."""
    given = texts.sparkSession.sparkContext.broadcast({w: k for k, w in enumerate(vocabulary)})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = given.value
        none = len(known)
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                text = text.as_py() or b""
                words, kinds = text.split(), characters(text)
                lower = text.lower().split()
                held = Counter(map(known.get, lower, repeat(none)))
                held.pop(none, None)
                # The least checksum among the words is the same for copies and mostly for near copies.
                group = min(map(zlib.crc32, set(lower)), default=0) % GROUPS
                rows.append((len(words), int(kinds.sum() - kinds[SPACE]), int(kinds[SYMBOL]), repeated_lines(text),
                             repeated_words(words), group, kinds.tolist(), list(held), list(held.values())))
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "group", "kinds", "common", "times"]
            types = [pa.int64()] * 5 + [pa.int32()] + [pa.list_(t) for t in (pa.int64(), pa.int32(), pa.int64())]
            columns = zip(*rows) if rows else repeat([], len(names))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["language"], *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["id", "language", *names])

    return texts.mapInArrow(measure, f"id {texts.schema['id'].dataType.simpleString()}, language string, n_words long, word_chars long, n_symbols long, "
                            "n_dup_lines long, n_repeat_words long, group int, kinds array<long>, common array<int>, times array<long>")


def _references(measured: DataFrame, languages: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: shares of the kinds of characters, its common words, and their shares with that of all others last."""
    of = measured.where(F.col("language").isin(languages) & (F.col("n_words") > 0))
    entry = lambda kind, at, n: F.struct(F.lit(kind).alias("kind"), at.cast("int").alias("at"), n.cast("long").alias("n"))
    entries = F.concat(
        F.transform("kinds", lambda n, i: entry("character", i, n)),
        F.transform(F.arrays_zip("common", "times"), lambda x: entry("word", x["common"], x["times"])),
        F.array(entry("words", F.lit(0), F.col("n_words"))))
    sums = of.select("language", "group", F.explode(entries).alias("e")).groupBy("language", "group", "e.kind", "e.at").agg(F.sum("e.n").alias("n"))

    def median(sums: pd.DataFrame, kind: str, total: pd.Series) -> pd.Series:
        table = sums[sums["kind"] == kind].pivot(index="at", columns="group", values="n").reindex(columns=total.index).fillna(0)
        return (table / total).median(axis=1)

    found = {}
    for language, part in sums.toPandas().groupby("language"):
        letters, words = (part[part["kind"] == k].groupby("group")["n"].sum() for k in ("character", "words"))
        common = median(part, "word", words)
        common = common[common >= COMMON].sort_index()
        kinds = median(part, "character", letters).reindex(range(BEYOND + 1)).fillna(0).to_numpy()
        found[language] = kinds / kinds.sum(), common.index.to_numpy(), np.append(common, max(0.0, 1 - common.sum()))
    return found


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions, 0 to 1."""
    middle = (p + q) / 2
    bits = sum(float((x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum()) for x in (p, q))
    return max(0.0, bits / 2) ** 0.5


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", least_words: int = 10,
            most_repeated: float = 0.2, judged_words: int = 30, judged_characters: int = 200, word_limit: float = 0.08,
            word_noise: float = 6.0, character_limit: float = 0.32) -> DataFrame:
    """Judge every text by counts of words and repeats and by its distance from its language.

    A text fails if it has under ``least_words`` words or more than a share ``most_repeated`` in repeated runs of five; else
    if its characters are farther than ``character_limit`` from the language's, or the square of its common words' distance is over ``word_limit``
    + ``word_noise`` / words, since short texts stray by chance. Texts under ``judged_characters`` or ``judged_words`` are too
    short for these distances. References come from all texts of a language, as medians over groups of them. Texts
    without a language take the nearest reference; those of languages too rare for one are judged by counts alone.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, character_distance,
    word_distance, kept); distances that were not judged are null. Null and empty texts have no words and fail.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language"))
    common = _common_words(texts)
    measured = stored(_measured(texts, sorted(set().union(*common.values()))), "text-measures")
    given = docs.sparkSession.sparkContext.broadcast(_references(measured, list(common)))

    def distances(row: tuple) -> tuple[float | None, float | None]:
        language, n_words, kinds, at, times = row
        references = given.value.values() if language is None else [given.value[language]] if language in given.value else []
        kinds, at, times = np.array(kinds, float), np.array(at, np.int64), np.array(times, float)
        characters, words = [], []
        for shares, reference_words, reference in references:
            if kinds.sum() >= judged_characters:
                characters.append(divergence(kinds / kinds.sum(), shares))
            if n_words >= judged_words:
                held = np.zeros(len(reference))
                place = np.searchsorted(reference_words, at)
                there = np.append(reference_words, -1)[place] == at
                held[place[there]] = times[there]
                held[-1] = n_words - held.sum()
                words.append(divergence(held / n_words, reference))
        return min(characters, default=None), min(words, default=None)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("language", "n_words", "kinds", "common", "times")))
            found = [distances(r) for r in rows]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in plain), *(pa.array([f[k] for f in found], pa.float64()) for k in (0, 1))],
                                             [*plain, "character_distance", "word_distance"])

    plain = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in measured.schema if f.name in plain)
    compared = measured.mapInArrow(compare, f"{schema}, character_distance double, word_distance double")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    strays = (F.coalesce(F.col("character_distance") > character_limit, F.lit(False))
              | F.coalesce(F.pow("word_distance", F.lit(2)) > word_limit + word_noise / F.col("n_words"), F.lit(False)))
    return compared.select(F.col("id").alias(id_col), *plain[1:], failed.alias("base_failed"), "character_distance", "word_distance",
                           (~failed & ~strays).alias("kept"))
