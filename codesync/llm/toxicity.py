"""Toxicity scores from gradient-boosted trees over a few dense features of each text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.storage import stored

#: Insults that every lexicon starts from; the rest is learned from labels.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                          "tú ti usted ustedes vosotros".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
DISGUISED = re.compile(r"\b[a-z]++[0-9@$!*]++[a-z]\w*+")
STEM_LETTERS = range(4, 9)
#: A stem is toxic if it is so many times as common in toxic texts as in others, and in so many of them.
STEM_RATIO, STEM_TEXTS = 12, 3
LEXICON_STEMS = 5000
KNOWN_WORDS = 500_000
FEATURES = ["words", "hits", "hit_share", "seed_hits", "near_second_person", "capitals", "punctuation", "disguised", "longest_run"]


class Lexicon(dict):
    """Maps words to 2 (insult that is always known), 1 (word with a learned stem) or 0."""

    def __init__(self, stems: Iterable[str]) -> None:
        super().__init__()
        self.stems = frozenset(stems)

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        bare = word.strip(".,;:!?\"'()*&%$#@-_")
        level = 2 if bare in INSULTS else int(any(bare[:n] in self.stems for n in STEM_LETTERS if len(bare) >= n))
        self[word] = level
        return level


def features(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    """The ``FEATURES`` of a whole text; all zero for a null or empty one."""
    if not text:
        return (0.0,) * len(FEATURES)
    low = text.lower()
    words = low.split()
    levels = list(map(lexicon.__getitem__, words))
    disguised = DISGUISED.findall(low)
    seeds = levels.count(2) + sum(w.translate(DISGUISES).replace("*", "") in INSULTS for w in disguised)
    at = [k for k, level in enumerate(levels) if level] if any(levels) else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - 5):k + 6]) for k in at)
    hits, n = len(at) + seeds - levels.count(2), max(1, len(words))
    chars = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    letters = chars[65:91].sum() + chars[97:123].sum()
    marks = chars[[33, 63, 42, 35, 36, 37, 38, 64]].sum()
    return (float(np.log1p(len(words))), float(hits), hits / n, float(seeds), near / max(1, hits), chars[65:91].sum() / max(1, letters),
            marks / len(text), len(disguised) / n, max(map(len, words), default=0) / len(text))


def _with_features(texts: DataFrame, stems: dict[int, list[str]]) -> DataFrame:
    """Add ``FEATURES`` to rows (id, fold, text, ...); ``stems`` has the lexicon for each fold."""
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons = {fold: Lexicon(s) for fold, s in stems.items()}
        for b in batches:
            rows = np.array([features(t.as_py(), lexicons[f.as_py()]) for t, f in zip(b["text"], b["fold"])]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([b[f.name] for f in kept] + [pa.array(c) for c in rows.T.copy()], [f.name for f in kept] + FEATURES)

    schema = [f"{f.name} {f.dataType.simpleString()}" for f in kept] + [f"{c} double" for c in FEATURES]
    return texts.mapInArrow(add, ", ".join(schema))


def learn_stems(sample: DataFrame) -> dict[int, list[str]]:
    """Toxic word beginnings from labelled rows (fold 0 or 1, toxic, text).

    Key 2 has those learned from all rows. Keys 0 and 1 have those for texts of that fold, learned from the other one,
    so that no text is judged by words that it taught itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, ...] = (Counter(), Counter(), Counter(), Counter())

        def counted() -> Iterator[pa.RecordBatch]:
            stems = list(set().union(*seen))
            for k in range(0, len(stems), 100_000):
                part = stems[k:k + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([c[s] for s in part], pa.int64()) for c in seen)],
                                                 ["stem", "clean0", "toxic0", "clean1", "toxic1"])
            for c in seen:
                c.clear()

        for b in batches:
            for text, fold, toxic in zip(b["text"], b["fold"], b["toxic"]):
                words = {w.strip(".,;:!?\"'()*&%$#@-_") for w in (text.as_py() or "").lower().split()}
                seen[2 * fold.as_py() + toxic.as_py()].update({w[:n] for w in words for n in STEM_LETTERS if len(w) >= n})
                if sum(map(len, seen)) > KNOWN_WORDS // 2:  # bounds the memory; Spark adds the parts up
                    yield from counted()
        yield from counted()

    kinds = ["clean0", "toxic0", "clean1", "toxic1"]
    counts = sample.select("text", "fold", "toxic").mapInArrow(count, "stem string, " + ", ".join(f"{k} long" for k in kinds))
    counts = counts.groupBy("stem").agg(*[F.sum(k).alias(k) for k in kinds]).where(F.col("toxic0") + F.col("toxic1") >= STEM_TEXTS)
    texts = {(r["fold"], r["toxic"]): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    learned = {}
    for key, folds in ((0, [1]), (1, [0]), (2, [0, 1])):
        toxic, clean = (sum((F.col(f"{k}{f}") for f in folds), F.lit(0)) for k in ("toxic", "clean"))
        n_toxic, n_clean = (max(1, sum(texts.get((f, t), 0) for f in folds)) for t in (1, 0))
        ratio = (toxic / n_toxic) / ((clean + 1) / n_clean)
        best = counts.where((toxic >= STEM_TEXTS) & (ratio >= STEM_RATIO)).orderBy(toxic.desc(), "stem").limit(LEXICON_STEMS)
        learned[key] = [r["stem"] for r in best.select("stem").collect()]
    return learned


@dataclass
class ToxicityModel:
    """A fitted scorer: the learned lexicon, the trees, and the calibration of their output."""

    stems: list[str]
    trees: PipelineModel | None
    calibration: object | None
    base_rate: float

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Rows (id, score) for all ``docs``; null and empty texts are scored by their all-zero features."""
        texts = docs.select(F.col(id_col).alias("id"), F.lit(0).alias("fold"), F.col(text_col).alias("text"))
        scored = _with_features(texts, {0: self.stems})
        if self.trees is None:
            return scored.select(F.col("id").alias(id_col), F.lit(self.base_rate).alias("score"))
        scored = self.calibration.transform(_raw(self.trees.transform(scored)))
        # A hundredth of the raw output keeps the order of texts that one calibration step puts together.
        return scored.select(F.col("id").alias(id_col), (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score"))


def _raw(predicted: DataFrame) -> DataFrame:
    return predicted.withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = 12_000, seed: int = 5) -> ToxicityModel:
    """Fit on a seeded sample of at most ``sample_rows`` labelled documents.

    Rows with a null label are ignored. The trees learn from three quarters of the sample and are calibrated on the
    rest. If the sample lacks one of the labels, the model scores its base rate.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    part = F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(8))
    sample = stored(texts.join(F.broadcast(chosen), "id").select(
        "id", "toxic", (part % 2).cast("int").alias("fold"), (part >= 6).alias("held"), "text"), "toxicity-sample")
    stems = learn_stems(sample)
    rows = stored(_with_features(sample, stems), "toxicity-features").coalesce(2).cache()
    try:
        rate = {r["toxic"]: r["count"] for r in rows.where("not held").groupBy("toxic").count().collect()}
        held = {r["toxic"] for r in rows.where("held").select("toxic").distinct().collect()}
        base = rate.get(1, 0) / max(1, sum(rate.values()))
        if len(rate) < 2:
            return ToxicityModel(stems[2], None, None, base)
        gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=seed, maxBins=64).fit(
            gather.transform(rows.where("not held")))
        model = PipelineModel([gather, trees])
        check = _raw(model.transform(rows.where("held") if len(held) == 2 else rows))
        steps = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(check)
        return ToxicityModel(stems[2], model, steps, base)
    finally:
        rows.unpersist()


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop documents that score ``threshold`` or more, with all rows of their ids; rows without an id stay.

    So do texts without words: nothing in them is toxic, and trees that saw none in training may say anything. The ids are stored first: Spark then knows their number, and moves no texts to drop a few rows.
    """
    worded = docs.where(F.col(text_col).rlike(r"\S"))
    toxic = stored(model.score(worded, id_col, text_col).where(F.col("score") >= threshold).select(id_col).distinct(), "toxic-ids")
    return docs.join(toxic, id_col, "left_anti")
