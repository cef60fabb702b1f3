"""Provider hierarchy and practice-assignment diagnostics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import runtime


def _c(name: str) -> Column:
    return F.col(name)


def bridge_overlaps(bridge: DataFrame) -> DataFrame:
    """Pairs of assignments under one parent whose inclusive date ranges overlap.

    Rows of a parent are numbered in (effective, end, provider, practice)
    order.  Because a later row starts no earlier, row ``b`` after ``a``
    overlaps it exactly when ``b`` starts on or before ``a`` ends; those
    partners are the next ``k`` rows, where ``k`` is read off a running
    count of starts merged with ``a``'s end on one time line.  Each ``a``
    then explodes into its ``k`` partner numbers and an equi-join on
    (parent, number) fetches them, so only overlapping pairs are ever formed.
    """
    rows = bridge.where(_c("end_date").isNotNull() & (_c("end_date") >= _c("effective_date"))).select(
        "parent_provider_id", "provider_id", "practice_id", "effective_date", "end_date"
    )
    order = Window.partitionBy("parent_provider_id").orderBy(
        "effective_date", "end_date", "provider_id", "practice_id"
    )
    numbered = runtime.cut_lineage(rows.withColumn("rn", F.row_number().over(order)))
    starts = numbered.select("parent_provider_id", _c("effective_date").alias("t"), F.lit(0).alias("kind"),
                             F.lit(None).cast("int").alias("rn"))
    probes = numbered.select("parent_provider_id", _c("end_date").alias("t"), F.lit(1).alias("kind"), "rn")
    timeline = Window.partitionBy("parent_provider_id").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reach = (
        starts.unionByName(probes)
        .withColumn("_started", F.sum(1 - _c("kind")).over(timeline))
        .where(_c("kind") == 1)
        .select("parent_provider_id", "rn", (_c("_started") - _c("rn")).alias("k"))
        .where(_c("k") > 0)
    )
    wanted = reach.select(
        "parent_provider_id", _c("rn").alias("rn_a"),
        F.explode(F.sequence(_c("rn") + 1, _c("rn") + _c("k"))).alias("rn_b"),
    )
    a = numbered.select(
        "parent_provider_id", _c("rn").alias("rn_a"), _c("provider_id").alias("provider_id_a"),
        _c("practice_id").alias("practice_id_a"), _c("effective_date").alias("effective_date_a"),
        _c("end_date").alias("end_date_a"),
    )
    b = numbered.select(
        "parent_provider_id", _c("rn").alias("rn_b"), _c("provider_id").alias("provider_id_b"),
        _c("practice_id").alias("practice_id_b"), _c("effective_date").alias("effective_date_b"),
        _c("end_date").alias("end_date_b"),
    )
    pairs = wanted.join(a, ["parent_provider_id", "rn_a"]).join(b, ["parent_provider_id", "rn_b"])
    return pairs.select(
        "parent_provider_id", "provider_id_a", "practice_id_a", "effective_date_a", "end_date_a",
        "provider_id_b", "practice_id_b", "effective_date_b", "end_date_b",
        F.greatest("effective_date_a", "effective_date_b").alias("overlap_start"),
        F.least("end_date_a", "end_date_b").alias("overlap_end"),
    )


def hierarchy_roots(providers: DataFrame) -> DataFrame:
    """Top of each provider's parent chain, by pointer jumping.

    A provider whose parent is itself, NULL or unknown is a root.  Each round
    every provider replaces its ancestor pointer with its ancestor's pointer
    and adds up the links, so after ``r`` rounds it points ``2**r`` links up;
    ``ceil(log2(n)) + 1`` rounds reach any root.  A pointer that still is not
    a root then sits on a loop.
    """
    p = providers.select("provider_id", "parent_provider_id")
    ids = p.select(_c("provider_id").alias("_pid"))
    first = p.join(ids, p["parent_provider_id"] == ids["_pid"], "left").select(
        "provider_id",
        F.when(
            _c("_pid").isNotNull() & (_c("parent_provider_id") != _c("provider_id")), _c("parent_provider_id")
        ).otherwise(_c("provider_id")).alias("anc"),
    )
    state = runtime.cut_lineage(
        first.withColumn("dist", F.when(_c("anc") != _c("provider_id"), F.lit(1)).otherwise(F.lit(0)))
    )
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        hop = state.select(_c("provider_id").alias("_via"), _c("anc").alias("_anc2"), _c("dist").alias("_d2"))
        nxt = state.join(hop, state["anc"] == hop["_via"]).select(
            "provider_id", _c("_anc2").alias("anc"), (_c("dist") + _c("_d2")).alias("dist")
        )
        nxt = runtime.cut_lineage(nxt)
        changed = nxt.join(state.select("provider_id", _c("anc").alias("_old")), "provider_id").where(
            _c("anc") != _c("_old")
        ).count()
        state = nxt
        if changed == 0:
            break
    fixed = first.where(_c("anc") == _c("provider_id")).select(_c("provider_id").alias("_root"))
    out = state.join(fixed, state["anc"] == fixed["_root"], "left")
    in_loop = _c("_root").isNull()
    return out.select(
        "provider_id",
        F.when(~in_loop, _c("anc")).alias("root_provider_id"),
        F.when(~in_loop, _c("dist")).cast("int").alias("depth"),
        in_loop.alias("in_loop"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

PROVIDER_BRIDGE_OVERLAPS_SQL = """
WITH r AS (SELECT * FROM provider_practices WHERE end_date IS NOT NULL AND end_date >= effective_date)
SELECT a.parent_provider_id, a.provider_id AS provider_id_a, a.practice_id AS practice_id_a,
       a.effective_date AS effective_date_a, a.end_date AS end_date_a,
       b.provider_id AS provider_id_b, b.practice_id AS practice_id_b,
       b.effective_date AS effective_date_b, b.end_date AS end_date_b,
       greatest(a.effective_date, b.effective_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
FROM r a JOIN r b ON a.parent_provider_id = b.parent_provider_id
 AND (a.effective_date, a.end_date, a.provider_id, a.practice_id)
   < (b.effective_date, b.end_date, b.provider_id, b.practice_id)
 AND greatest(a.effective_date, b.effective_date) <= least(a.end_date, b.end_date)
"""
