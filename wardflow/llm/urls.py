"""Allowing and blocking URLs by pattern rules.

A rule is written ``host/path``: it fits the host and its subdomains if the URL's
path starts with the rule's; ``*`` stands for any characters.  Rules are looked up
by one literal token each, the one that all URLs together hold least often.  The
tokens of a URL fetch the candidate rules, and only these run their regular
expression.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Rule:
    text: str
    verdict: str

    def regex(self) -> re.Pattern:
        """Fits the host followed by the path."""
        return re.compile(r"(?:[^/]*\.)?" + ".*".join(map(re.escape, self.text.split("*"))), re.DOTALL)

    def tokens(self) -> list[str]:
        """Tokens that every fitting URL holds as a whole: no wildcard or open end touches them."""
        found = []
        for m in TOKEN.finditer(self.text):
            before, after = self.text[: m.start()][-1:], self.text[m.end() :][:1]
            if before != "*" and after not in ("*", ""):
                found.append(m[0])
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def rule_index(pages: DataFrame, rules: list[Rule]) -> dict[str | None, list[tuple[re.Pattern, Rule]]]:
    """Rules by their rarest token over all URLs; those without a token under None."""
    wanted = {t for r in rules for t in r.tokens()}
    shared = pages.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        total: Counter[str] = Counter()
        for batch in batches:
            for url in batch.column("url").to_pylist():
                total.update(shared.value.intersection(TOKEN.findall("".join(split_url(url)))))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["token", "n"])

    rows = pages.select("url").mapInArrow(count, "token string, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect()
    seen = {r["token"]: r["n"] for r in rows}
    index: dict[str | None, list[tuple[re.Pattern, Rule]]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens(), key=lambda t: (seen.get(t, 0), t), default=None), []).append((rule.regex(), rule))
    return index


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row with a ``url``.

    The longest fitting rule decides; of equally long ones, the first in order
    of text.  Where none fits, ``rule`` is NULL and the verdict ``otherwise``.  A
    NULL url has an empty host and path.  The columns replace any of these names.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = pages.drop(*added)
    shared = pages.sparkSession.sparkContext.broadcast(rule_index(pages, rules))
    kind = T.StructType(kept.schema.fields + [T.StructField(c, T.StringType()) for c in added])

    def judge(batches):
        index = shared.value
        for batch in batches:
            out = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                whole = host + path
                near = [c for t in {None, *TOKEN.findall(whole)} for c in index.get(t, ())]
                fits = [rule for regex, rule in near if regex.match(whole)]
                best = min(fits, key=lambda r: (-len(r.text), r.text), default=None)
                out.append((host, path, best and best.text, best.verdict if best else otherwise))
            columns = [pa.array([row[i] for row in out], pa.string()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return kept.mapInArrow(judge, kind)
