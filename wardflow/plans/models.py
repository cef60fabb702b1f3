"""Learned predictions: denial recovery and encounter length of stay.

Both models are fitted on the cluster -- a Spark ML logistic regression over
quantile-binned amounts for recovery, a back-off table of grouped medians for
length of stay -- use only facts known at the time of the prediction, and
hold out every id divisible by five for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import to_day
from wardflow.plans.encounters import distinct_events, length_of_stay

HOLDOUT_MOD = 5


def _c(name: str) -> Column:
    return F.col(name)


def is_holdout(id_col: str) -> Column:
    return F.pmod(_c(id_col), F.lit(HOLDOUT_MOD)) == 0


# ------------------------------------------------------------- denial recovery
#: Amount columns binned by quantile: recovery falls off in steps as amounts grow.
DENIAL_BINNED = ["denied", "billed"]
DENIAL_NUMERIC = ["denied_share"]


def denial_features(denials: DataFrame) -> DataFrame:
    """Closed denials with posting-time features and the recovered label."""
    closed = (
        denials.where(_c("complete_date").isNotNull())
        .select(
            "denial_id", "denied_amount", "billed_amount", "recovery_amount",
        )
        .dropDuplicates(["denial_id"])
    )
    denied = F.greatest(F.coalesce(_c("denied_amount").cast("double"), F.lit(0.0)), F.lit(0.0))
    billed = F.greatest(F.coalesce(_c("billed_amount").cast("double"), F.lit(0.0)), F.lit(0.0))
    return closed.select(
        "denial_id",
        denied.alias("denied"),
        billed.alias("billed"),
        (F.log1p(denied) - F.log1p(billed)).alias("denied_share"),
        (F.coalesce(_c("recovery_amount"), F.lit(0)) > 0).cast("double").alias("label"),
    )


def denial_recovery_scores(denials: DataFrame, bins: int = 10) -> DataFrame:
    """``denial_id``, ``p_recovered`` for held-out closed denials.

    Denied and billed amounts are cut into ``bins`` quantile bins (split
    points from a distributed approximate quantile pass), one-hot encoded,
    and fed with the denied share of the bill to a logistic regression.
    """
    data = denial_features(denials)
    train = data.where(~is_holdout("denial_id"))
    test = data.where(is_holdout("denial_id"))
    binned = [f"{c}_bin" for c in DENIAL_BINNED]
    stages = [
        QuantileDiscretizer(inputCols=DENIAL_BINNED, outputCols=binned, numBuckets=bins, handleInvalid="keep"),
        OneHotEncoder(inputCols=binned, outputCols=[f"{c}_oh" for c in binned], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in binned] + DENIAL_NUMERIC, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100),
    ]
    scored = Pipeline(stages=stages).fit(train).transform(test)
    return scored.select("denial_id", vector_to_array("probability")[1].alias("p_recovered"))


# ------------------------------------------------------------- length of stay
def los_features(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Encounters with a length of stay and the facts known at their first admit."""
    stays = length_of_stay(events).select("encounter_id", "los_hours")
    ev = distinct_events(events, "encounter_id", "event_type", "event_ts", "department_id", "source_id").where(
        _c("event_type") == 1
    )
    first = ev.groupBy("encounter_id").agg(
        F.min(F.struct("event_ts", "event_id", "department_id", "source_id")).alias("_first")
    )
    acc = accounts.groupBy(_c("visit_id").alias("_visit")).agg(
        F.min("registration_type_id").alias("registration_type_id"), F.min("accommodation_id").alias("accommodation_id")
    )
    x = stays.join(first, "encounter_id").join(acc, _c("encounter_id") == _c("_visit"), "left")
    ts = _c("_first.event_ts")
    return x.select(
        "encounter_id",
        "los_hours",
        F.coalesce(_c("_first.department_id").cast("string"), F.lit("(missing)")).alias("department_text"),
        F.coalesce(_c("registration_type_id").cast("string"), F.lit("(missing)")).alias("registration_text"),
        F.coalesce(_c("accommodation_id").cast("string"), F.lit("(missing)")).alias("accommodation_text"),
        _c("_first.source_id").cast("double").alias("source_d"),
        F.hour(ts).cast("double").alias("hour_d"),
        F.dayofweek(to_day(ts)).cast("double").alias("dow_d"),
        F.month(to_day(ts)).cast("double").alias("month_d"),
    )


def los_predictions(events: DataFrame, accounts: DataFrame, doubt: float = 5.0) -> DataFrame:
    """``encounter_id``, ``predicted_hours`` (non-negative) for held-out encounters.

    Fitted with grouped approximate medians (the value that minimises
    absolute error within a group): the training median of the encounter's
    (registration type, first department) group, drawn towards that of its
    registration type, and this towards that of all, as if each group had
    ``doubt`` more encounters at the coarser median.
    """
    data = los_features(events, accounts)
    train = data.where(~is_holdout("encounter_id"))
    test = data.where(is_holdout("encounter_id"))
    median = F.percentile_approx("los_hours", 0.5, 10_000)
    fine = train.groupBy("registration_text", "department_text").agg(
        median.alias("_m_fine"), F.count(F.lit(1)).alias("_n_fine")
    )
    coarse = train.groupBy("registration_text").agg(median.alias("_m_coarse"), F.count(F.lit(1)).alias("_n_coarse"))
    overall = train.agg(median).scalar()
    x = test.join(fine, ["registration_text", "department_text"], "left").join(coarse, "registration_text", "left")

    def drawn(level: str, towards: Column) -> Column:
        n, own = F.coalesce(f"_n_{level}", F.lit(0)), F.coalesce(f"_m_{level}", F.lit(0.0))
        return (n * own + doubt * towards) / (n + doubt)

    pred = drawn("fine", drawn("coarse", overall))
    return x.select("encounter_id", F.greatest(F.lit(0.0), pred.cast("double")).alias("predicted_hours"))
