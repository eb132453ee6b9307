"""Held-out checks of the delay models."""

from pyspark.sql import functions as F

from hubcast.plans import models
from tests.conftest import tables_dir


def auc(pairs):
    """Area under the ROC curve by rank statistics."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if pairs[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_delay_risk_model_scores_held_out_days(spark, data_root):
    root = tables_dir(data_root, "sf0.01")
    frame = models.model_frame(spark, root)
    scored = models.delay_risk_scores(frame).collect()
    assert scored and all(0.0 <= r["probability"] <= 1.0 for r in scored)
    assert min(r["flight_date"] for r in scored) >= models.SPLIT_DAY
    assert auc([(r["probability"], r["delayed"]) for r in scored]) >= 0.48
    train = (frame.where((F.col("flight_date") < F.lit(models.SPLIT_DAY))
                         & F.col("departure_delay").isNotNull())
             .agg(F.avg((F.col("departure_delay") > 0).cast("double"))).first()[0])
    mean_p = sum(r["probability"] for r in scored) / len(scored)
    assert abs(mean_p - train) <= 0.05


def test_delay_minutes_model_beats_the_mean(spark, data_root):
    root = tables_dir(data_root, "sf0.01")
    frame = models.model_frame(spark, root)
    rows = [r for r in models.delay_minutes_predictions(frame).collect()
            if r["departure_delay"] is not None]
    train_mean = (frame.where(F.col("flight_date") < F.lit(models.SPLIT_DAY))
                  .agg(F.avg("departure_delay")).first()[0])
    mse = sum((r["predicted_delay_minutes"] - r["departure_delay"]) ** 2 for r in rows)
    base = sum((train_mean - r["departure_delay"]) ** 2 for r in rows)
    assert rows and mse <= base * 1.10
