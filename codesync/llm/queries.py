"""The operators applied to the standard tables: functions of (spark, folder of tables) with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesync.llm import (
    boilerplate, decontamination, extraction, lexical, licenses, packing, quality, secrets, sharding, simhash, topk, toxicity,
)
from codesync.llm.license_texts import LICENSE_NOTICES

SHARDS = 8
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names, on the driver as on the executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(id_col: str = "doc_id"):
    """Whether a document's labels are kept for measuring: a fixed quarter by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The scorer for ``docs``, fitted on labels that are not held out."""
    return toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, calibrated, with the held-out quarter marked."""
    docs = table(spark, folder, "documents")
    scores = toxicity_model(spark, docs, folder).score(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that five or more sources share, or ten for lines under five words."""
    return boilerplate.without_boilerplate(table(spark, folder, "documents"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards of equal row counts and equal mixtures of sources."""
    shards = sharding.proportional_shards(table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that it belongs to."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a known license notice."""
    return licenses.find_licenses(table(spark, folder, "documents"), LICENSE_NOTICES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector, among all others."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), capacity=4096, end_id=1)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials; the counts and the digest are of the basic kinds only."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.KINDS))
    count = lambda test: F.size(F.filter(base, test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(of_kind, secrets.KINDS), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"), count(lambda s: s["live"]).alias("n_live"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, how far it strays from its language, and whether it is fit for training."""
    return quality.quality(table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, word by word."""
    return lexical.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)
