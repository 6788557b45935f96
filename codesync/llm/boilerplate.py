"""Remove lines that many distinct sites share, keeping one copy of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one widely shared line are dealt into.
SALTS = 64
#: Characters of scripts that put no spaces between words; two of them count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _least_sites(line: Column, min_sites: int, min_words: int, short_min_sites: int) -> Column:
    """Distinct sites from which a line is boilerplate; null for lines without letters or digits, such as a closing brace."""
    inner = F.trim(line)
    spaced = F.length(inner) - F.length(F.replace(inner, F.lit(" "))) >= min_words - 1
    unspaced = line.rlike(f"(?:[{UNSPACED}][^{UNSPACED}]*+){{{2 * min_words}}}")
    return F.when(line.rlike(r"[\p{L}\p{N}]"), F.when(spaced | unspaced, min_sites).otherwise(short_min_sites))


def widespread_lines(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Keys of ``lines`` (key, site, id, least) found on ``least`` distinct sites or more: rows (key, keeper).

    One HyperLogLog sketch per line merges across tasks. A line whose estimate is within three standard errors of the
    threshold, or within one site of it, gets an exact distinct count, so the outcome is exact. ``keeper`` is the least
    id that holds the line.
    """
    margin = F.greatest(F.lit(1.0), 3 * 1.04 / 2 ** (precision / 2) * F.col("least"))
    spread = lines.groupBy("key").agg(F.hll_sketch_agg("site", precision).alias("sketch"), F.min("id").alias("keeper"),
                                      F.min("least").alias("least"))
    spread = spread.select("key", "keeper", "least", (F.hll_sketch_estimate("sketch") - F.col("least")).alias("over"))
    sure = spread.where(F.col("over") > margin).select("key", "keeper")
    near = spread.where(F.abs("over") <= margin).select("key")
    # Counted per site before the join, which a common line would otherwise fill with its copies.
    exact = (lines.groupBy("key", "site").agg(F.min("id").alias("id"), F.min("least").alias("least")).join(near, "key", "left_semi")
             .groupBy("key").agg(F.count("*").alias("sites"), F.min("id").alias("keeper"), F.min("least").alias("least"))
             .where("sites >= least").select("key", "keeper"))
    return sure.unionByName(exact)


def without_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                        min_sites: int = 5, min_words: int = 5, short_min_sites: int | None = None,
                        count_col: str | None = "lines_removed") -> DataFrame:
    """Drop from each text the lines that ``min_sites`` distinct sites share; the document with the least id keeps them.

    Lines are compared without surrounding spaces. Chance repeats lines under ``min_words`` words, so they go only from
    ``short_min_sites`` sites on, twice ``min_sites`` if not given. Lines without letters or digits are layout and stay.
    Returns all rows and columns with the text cut and the number of lines removed (long) as ``count_col``, unless that is
    None; a column of this name is replaced. Rows with equal ids lose the same lines. Null texts and rows with a null
    id stay as they are; a null site counts as one site. A document whose lines all go keeps an empty text.
    """
    least = _least_sites(F.col("line"), min_sites, min_words, short_min_sites or 2 * min_sites)
    line = F.explode(F.split(text_col, "\n"))
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), line.alias("line")
    ).select("id", "site", _key(F.col("line")).alias("key"), least.alias("least")).where("least is not null")
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    shared = widespread_lines(lines).select("key", "keeper", salt.alias("salt"))
    drop = (lines.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(shared, ["key", "salt"])
            .where("id != keeper").groupBy("id").agg(F.collect_set("key").alias("_shared_keys"))
            .withColumnRenamed("id", "_shared_id"))
    joined = docs.join(drop, docs[id_col] == drop["_shared_id"], "left")
    parts = F.split(text_col, "\n")
    stays = F.filter(parts, lambda x: ~F.array_contains("_shared_keys", _key(x)))
    cut = F.col("_shared_keys").isNotNull()
    removed = F.when(cut, F.size(parts) - F.size(stays)).otherwise(0).cast("long")
    text = F.when(cut, F.array_join(stays, "\n")).otherwise(F.col(text_col))
    columns = [(text if c == text_col else docs[c]).alias(c) for c in docs.columns if c != count_col]
    return joined.select(*columns, *([removed.alias(count_col)] if count_col else []))
