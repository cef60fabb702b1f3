"""Text comparison helpers.

Source systems deliver labels, statuses and names with inconsistent case and
trailing blanks (``'Posted '``, ``'posted'``, ``'HB '``).  Every comparison of
such text goes through :func:`norm`, so ``'SRH ICU '`` equals ``'srh icu'``.
Collated string types are avoided on purpose: ``LIKE`` does not accept them.

Given a column *name*, each helper returns a single SQL expression
(``F.expr``), so building a plan costs one call into the JVM per helper
rather than one per sub-expression; given a Column it composes Columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _key(value: str) -> str:
    return value.rstrip(" ").lower()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_sql(name: str) -> str:
    return f"lower(rtrim({sql_name(name)}))"


def norm(c: Column | str) -> Column:
    """Lower-cased text with trailing spaces removed (NULL stays NULL)."""
    if isinstance(c, str):
        return F.expr(norm_sql(c))
    return F.lower(F.rtrim(c))


def norm_eq(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces."""
    if isinstance(c, str):
        return F.expr(f"{norm_sql(c)} = {sql_text(_key(value))}")
    return norm(c) == F.lit(_key(value))


def norm_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c`` is one of ``values`` ignoring case and trailing spaces.

    A NULL input satisfies neither ``IN`` nor ``NOT IN``, as in SQL.
    """
    keys = [_key(v) for v in values]
    if isinstance(c, str):
        return F.expr(f"{norm_sql(c)} IN ({', '.join(sql_text(k) for k in keys)})")
    return norm(c).isin(keys)


def contains(c: Column | str, fragment: str) -> Column:
    """Case-insensitive substring test (``LIKE '%fragment%'``)."""
    if isinstance(c, str):
        return F.expr(f"contains({norm_sql(c)}, {sql_text(fragment.lower())})")
    return norm(c).contains(fragment.lower())


def ends_with(c: Column | str, suffix: str) -> Column:
    """Case-insensitive suffix test, trailing blanks of ``c`` ignored."""
    if isinstance(c, str):
        return F.expr(f"endswith({norm_sql(c)}, {sql_text(suffix.lower())})")
    return norm(c).endswith(suffix.lower())


def matches(c: Column | str, include: Iterable[str] = (), exclude: Iterable[str] = ()) -> Column:
    """All ``include`` fragments present and no ``exclude`` fragment present.

    Fragments are plain substrings compared without case.  NULL input gives
    NULL, which a filter treats as false.
    """
    if isinstance(c, str):
        n = norm_sql(c)
        parts = [f"contains({n}, {sql_text(f.lower())})" for f in include]
        parts += [f"NOT contains({n}, {sql_text(f.lower())})" for f in exclude]
        return F.expr(" AND ".join(parts) if parts else "TRUE")
    cond = F.lit(True)
    for frag in include:
        cond = cond & contains(c, frag)
    for frag in exclude:
        cond = cond & ~contains(c, frag)
    return cond


def label_exact(c: Column | str, mapping: dict[str, str]) -> Column:
    """Maps names to labels by normalised equality; anything else is NULL."""
    if isinstance(c, str) and mapping:
        whens = " ".join(f"WHEN {sql_text(_key(k))} THEN {sql_text(v)}" for k, v in mapping.items())
        return F.expr(f"CASE {norm_sql(c)} {whens} ELSE CAST(NULL AS STRING) END")
    n = norm(c)
    out = None
    for name, label in mapping.items():
        test = n == F.lit(_key(name))
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def label_like(c: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Maps names to labels by substring rules; the first matching rule wins."""
    rules = list(rules)
    if isinstance(c, str) and rules:
        n = norm_sql(c)
        whens = " ".join(f"WHEN contains({n}, {sql_text(f.lower())}) THEN {sql_text(v)}" for f, v in rules)
        return F.expr(f"CASE {whens} ELSE CAST(NULL AS STRING) END")
    out = None
    for fragment, label in rules:
        test = contains(c, fragment)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
