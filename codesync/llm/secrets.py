"""Credentials in texts, told apart from widely copied examples by who else holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesync.llm.storage import stored

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order that ties follow: pattern, group that holds the value, least length of the value.
KINDS = {"assign": (ASSIGNMENT, 1, 6), "access": (r"AKIA[A-Z0-9]{16,}", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
#: Credentials that show by their form alone: key blocks, and tokens that start with their issuer's prefix.
FORMS = {
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----([^-]*+(?:-(?!----END )[^-]*+)*+)-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----", 1, 64),
    "issued": (r"(?<![A-Za-z0-9_])(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}|xox[abeprs]-[A-Za-z0-9-]{10,}|"
               r"[rs]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{36}|SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43})", 0, 15),
}
ALL_KINDS = KINDS | FORMS
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:bigint>>"
#: Parts that the holders of one widely copied value are dealt into.
SALTS = 64


def _spans(text: Column, kind: str) -> Column:
    """Matches of one kind as ``SPANS``; the texts between matches and the matches add up to every position."""
    pattern, group, least = ALL_KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"),
                           values.alias("value"))
    none = F.expr(f"cast(array() as {SPANS})")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(list(ALL_KINDS).index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.xxhash64(x["value"]).alias("value"))
        spans = F.when(F.length(x["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    walked = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """Find credentials in whole texts and say of each whether it looks live or like a copied example.

    A value that ``example_owners`` distinct owners or more hold is an example that people copy; one that fewer hold
    belongs to them and looks live. Values found by their form alone count for ownership too, and are returned if they look
    live and no other span covers them.

    Returns one row per document: id and ``secrets``, an array of (start, rank, end, kind, value, repositories, owners,
    live) ordered by start, then kind. Positions count code points and ``value`` is a hash. A null text has none, null
    repositories or owners count as one, and rows that repeat an id are kept apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    uncovered = lambda f: ~F.exists("base", lambda b: (b["start"] <= f["start"]) & (f["end"] <= b["end"]))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), named(repository_col).alias("repository"),
        named(owner_col).alias("owner"), F.concat(*[_spans(text, kind) for kind in KINDS]).alias("base"),
        F.concat(*[_spans(text, kind) for kind in FORMS]).alias("formed")).select(
        "row", "id", "repository", "owner", F.array_sort(F.concat("base", F.filter("formed", uncovered))).alias("spans")),
        "secret-spans")
    found = rows.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    spread = lambda c: found.select("value", c).distinct().groupBy("value").agg(F.count("*").alias(f"{c}_count"))
    holders = spread("repository").join(spread("owner"), "value").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    judged = found.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).join(holders, ["value", "salt"])
    judged = judged.where((F.col("span.rank") < len(KINDS)) | (F.col("owner_count") < example_owners))
    secrets = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.rank", "span.end", "span.kind", "span.value", F.col("repository_count").alias("repositories"),
        F.col("owner_count").alias("owners"), (F.col("owner_count") < example_owners).alias("live")))).alias("secrets"))
    none = F.expr("array()").cast(secrets.schema["secrets"].dataType)
    return rows.select("row", "id").join(secrets, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets"))
