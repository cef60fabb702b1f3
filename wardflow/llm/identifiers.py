"""Personal identifiers in text: fixed formats, and what stands in the same contexts.

E-mail, IP, card and phone numbers have fixed formats.  Others are found by
bootstrapping.  A pattern is the word and the punctuation before an instance, a
string or groups with digits.  Identifiers of known format are the seeds.  In a few rounds
patterns are scored by the share of sure instances that they introduce, and
instances by the patterns that introduce them.  What a good pattern introduces
counts as an identifier too.

Everything runs as DataFrame operations, over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import runtime

LOCAL = "[A-Za-z0-9._%+-]"
#: Formats by kind, in order of report.  Each starts where a run of its characters starts, so long runs are read once.
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A word and up to six other characters.
BEFORE = r"(?<!\p{L})\p{L}{2,24}+[^\p{L}\p{N}]{1,6}+"
LONGEST_BEFORE = 31  # with the character that the word may not continue
#: Up to eight letters and digits, and what may stand between two of them: a blank, a hyphen, or brackets around digits.
GROUP = r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{1,8}+(?![A-Za-z0-9]|[._%+@][A-Za-z0-9])"
BETWEEN = r"(?:[ -]?\((?=[0-9]{1,6}\))|(?<=\([0-9]{1,6})\)[ -]?|[ -])"
#: BEFORE, and groups with digits (bank codes of four capitals may stand among them) or a string of six or more characters with a digit.
MENTION = (
    rf"{BEFORE}(?:{GROUP}(?:{BETWEEN}(?:{GROUP}|[A-Z]{{4}}(?= [0-9])))++|"
    r"(?=[A-Za-z._%+@-]*+[0-9])[A-Za-z0-9]++(?:[._%+@-]++[A-Za-z0-9]++)*+(?<=[^\s]{6}))"
)
#: What stands before the instance in a mention; a bracket around its first digits belongs to the instance.
INSTANCE = r"^\p{L}++[^\p{L}\p{N}]+?(?=\([0-9]+\)|[\p{L}\p{N}])"
#: Keys of 32 or more hexadecimal digits are seeds besides the formats above.
KEY = "^[0-9a-fA-F]{32,}$"

#: Instances of a known format's shape; if they are valid they are found as such.
SHAPED = r"^(?:[0-9](?:[ -]?[0-9]){12,18}|[0-9]+(?:\.[0-9]+){3})$"

SPANS = "array<struct<start: bigint, end: bigint, text: string, before: string>>"


@dataclass(frozen=True)
class Bootstrap:
    rounds: int = 3
    least_score: float = 0.5
    doubt: float = 2.0  # unsure instances that every pattern is taken to have besides its own


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(_digits(text))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda text: F.lit(True),
    "ip": lambda text: text.rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
    "card": _luhn,
    "phone": lambda text: F.length(_digits(text)).between(9, 15),
}


def _located(docs: DataFrame, name: str, pattern: str, before: int = 0) -> DataFrame:
    """Adds ``name``: all matches in ``text`` with their places in code points and up to ``before`` characters before them."""
    docs = docs.withColumn("_found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    part = lambda x: F.struct(F.length(x).alias("length"), F.right(x, F.lit(before)).alias("end"))
    between = F.when(F.size("_found") > 0, F.transform(F.split("text", pattern, -1), part))
    docs = docs.withColumn("_between", between)

    def add(state: Column, i: Column) -> Column:
        start = state["at"] + F.get("_between", i)["length"]
        end = start + F.length(F.get("_found", i))
        match = F.struct(
            start.alias("start"), end.alias("end"), F.get("_found", i).alias("text"), F.get("_between", i)["end"].alias("before")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(match)).alias("spans"))

    none = F.array().cast(SPANS)
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    spans = F.aggregate(F.sequence(F.lit(0), F.size("_found") - 1), zero, add, lambda state: state["spans"])
    return docs.withColumn(name, F.when(F.size("_found") > 0, spans).otherwise(none)).drop("_found", "_between")


def _valid_spans(kind: str) -> Column:
    """The matches of one format that are valid, as ``kind``, ``start``, ``end``, and ``instance`` with its ``pattern``."""
    pattern = lambda x: F.lower(F.regexp_extract(x["before"], f"{BEFORE}$", 0))
    return F.transform(F.filter(kind, lambda x: VALID[kind](x["text"])), lambda x: F.struct(
        F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        x["text"].alias("instance"), pattern(x).alias("pattern"),
    ))


def _good_patterns(edges: DataFrame, settings: Bootstrap) -> DataFrame:
    """Patterns whose instances are mostly sure, from ``pattern``, ``instance``, ``seed``."""
    edges = runtime.cut_lineage(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for i in range(settings.rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + settings.doubt)).alias("trust"))
        if i + 1 == settings.rounds:
            return patterns.where(F.col("trust") >= settings.least_score).select("pattern")
        known = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("trust").alias("trust"))
        scored = edges.join(known, "instance").withColumn("score", F.greatest(F.col("seed").cast("double"), "trust"))
    return scored.select("pattern").where("false")


def find_identifiers(docs: DataFrame, settings: Bootstrap = Bootstrap()) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and the ``spans`` of identifiers in the whole ``text``.

    ``spans`` is an array of ``kind`` (``email``, ``ip``, ``card``, ``phone``, or
    ``context`` for what a good pattern introduces), ``start`` and ``end`` in code
    points, end exclusive, by kind in this order and start.  Matches of one
    format don't overlap; a ``context`` span overlaps no other.  A NULL text has
    none.  Repeated rows stay repeated, other columns are ignored.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in FORMATS.items():
        found = _located(found, kind, pattern, LONGEST_BEFORE)
        found = found.withColumn(kind, _valid_spans(kind))
    found = _located(found, "mention", MENTION)
    # only the spans are kept, and each row gets a number of its own
    found = runtime.cut_lineage(found.drop("text")).withColumn("row", F.monotonically_increasing_id())

    formats = F.concat(*FORMATS)
    known = F.transform(formats, lambda x: F.struct(*(x[c].alias(c) for c in ("kind", "start", "end"))))
    seeds = found.select(F.explode(formats).alias("x")).select("x.pattern", "x.instance", F.lit(True).alias("seed")).where("pattern != ''")
    found = found.select("row", "doc_id", known.alias("known"), "mention")
    mentions = found.select("row", "known", F.explode("mention").alias("m")).withColumn("instance", F.regexp_replace("m.text", INSTANCE, ""))
    start = F.col("m.end") - F.length("instance")
    mentions = mentions.where((F.length(F.regexp_replace("instance", r"[\s()]", "")) >= 6) & ~F.col("instance").rlike(SHAPED)).select(
        "row", "instance", start.alias("start"), F.col("m.end").alias("end"),
        F.lower(F.substring("m.text", F.lit(1), F.length("m.text") - F.length("instance"))).alias("pattern"),
        F.exists("known", lambda k: (k["start"] < F.col("m.end")) & (k["end"] > start)).alias("known"),
        F.col("instance").rlike(KEY).alias("seed"),
    )
    edges = mentions.where("seed or not known").select("pattern", "instance", "seed").unionByName(seeds)
    good = _good_patterns(edges, settings)
    more = mentions.where("not known").join(good, "pattern", "left_semi").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("more")
    )
    both = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.concat("known", "more"))
    return found.join(more, "row", "left").select("doc_id", both.alias("spans"))
