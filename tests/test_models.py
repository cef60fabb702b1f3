import pytest

from wardflow.jobs import models as jobs
from wardflow.plans import models as plan
from wardflow.sources.tables import Tables


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("data", ["sf001"])
def test_recovery_classifier_auc(spark, request, data):
    tables = request.getfixturevalue(data)
    scores = jobs.denial_recovery_classifier(spark, tables)
    labels = plan.denial_features(Tables(spark, tables)["denial_lines"]).select("denial_id", "label")
    rows = scores.join(labels, "denial_id").collect()
    assert rows and all(0.0 <= r["p_recovered"] <= 1.0 for r in rows)
    assert all(r["denial_id"] % 5 == 0 for r in rows)
    assert _auc([(r["p_recovered"], int(r["label"])) for r in rows]) >= 0.55
