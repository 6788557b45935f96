"""String rules of the source system, as built-in column expressions.

The source system compares text ignoring case and trailing spaces (but not leading
ones), measures length without trailing spaces, and treats NULL as empty in CONCAT.
Helpers accept a column name or a Column; given names they build one SQL expression, so a
rule costs a single call into the JVM while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _names(*cols) -> bool:
    return all(isinstance(c, str) for c in cols)


def norm(c: Column | str) -> Column:
    """Comparison form: lower case, trailing spaces removed (leading spaces kept)."""
    if _names(c):
        return F.expr(f"lower(rtrim({_q(c)}))")
    return F.lower(F.rtrim(_c(c)))


def approx_eq(a: Column | str, b: Column | str) -> Column:
    """Equal ignoring case and trailing spaces; NULL on either side is not equal."""
    if _names(a, b):
        return F.expr(f"lower(rtrim({_q(a)})) = lower(rtrim({_q(b)}))")
    return norm(a) == norm(b)


def eq_text(c: Column | str, literal: str) -> Column:
    """``c`` equals a literal ignoring case and trailing spaces."""
    if _names(c):
        return F.expr(f"lower(rtrim({_q(c)})) = {_lit(literal.rstrip(' ').lower())}")
    return norm(c) == F.lit(literal.rstrip(" ").lower())


def in_texts(c: Column | str, literals: tuple[str, ...] | list[str]) -> Column:
    """``c`` is one of the literals, ignoring case and trailing spaces; NULL is never in the list."""
    values = [s.rstrip(" ").lower() for s in literals]
    if _names(c):
        return F.expr(f"lower(rtrim({_q(c)})) IN ({', '.join(_lit(v) for v in values)})")
    return norm(c).isin(values)


def trimmed(c: Column | str) -> Column:
    """Leading and trailing spaces removed (spaces only)."""
    return F.expr(f"trim({_q(c)})") if _names(c) else F.trim(_c(c))


def is_blank(c: Column | str) -> Column:
    """Empty after trimming spaces; NULL for a NULL input."""
    return F.expr(f"trim({_q(c)}) = ''") if _names(c) else F.trim(_c(c)) == F.lit("")


def blank_to_null(c: Column | str) -> Column:
    """NULL when empty after trimming spaces, otherwise the value untrimmed."""
    if _names(c):
        return F.expr(f"CASE WHEN trim({_q(c)}) != '' THEN {_q(c)} END")
    return F.when(F.trim(_c(c)) != F.lit(""), _c(c))


def text_len(c: Column | str) -> Column:
    """Length without trailing spaces."""
    return F.expr(f"length(rtrim({_q(c)}))") if _names(c) else F.length(F.rtrim(_c(c)))


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """Starts with ``prefix`` in any case; NULL for a NULL input."""
    if _names(c):
        return F.expr(f"lower(substring({_q(c)}, 1, {len(prefix)})) = {_lit(prefix.lower())}")
    return F.lower(F.substring(_c(c), 1, len(prefix))) == F.lit(prefix.lower())


def concat_keep_separator(a: Column | str, sep: str, b: Column | str) -> Column:
    """``a + sep + b`` where a NULL part counts as empty, so the separator always stays."""
    if _names(a, b):
        return F.expr(f"concat(coalesce({_q(a)}, ''), {_lit(sep)}, coalesce({_q(b)}, ''))")
    return F.concat(F.coalesce(_c(a), F.lit("")), F.lit(sep), F.coalesce(_c(b), F.lit("")))


def truncate(c: Column | str, width: int) -> Column:
    """Cut to ``width`` characters, as a cast to a narrower text type does."""
    return F.expr(f"substring({_q(c)}, 1, {width})") if _names(c) else F.substring(_c(c), 1, width)


def like_ci(c: Column | str, pattern: str) -> Column:
    """LIKE with ``%`` and ``_`` wildcards, ignoring case."""
    return _c(c).ilike(pattern)
