"""Learning jobs, checked on held-out 2024 rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ticketlens.operators import models
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.plans import models as model_jobs
from ticketlens.sources import read_tickets


def test_hours_model_beats_the_median_law(spark, sf001):
    clean = clean_tickets(read_tickets(spark, sf001))
    model = models.fit_hours_model(clean, 2022, 2023)
    train = clean.where(F.year("date").between(2022, 2023) & F.col("num_hours").isNotNull())
    medians = train.groupBy("engineer").agg(F.percentile(F.col("num_hours").cast("double"), 0.5).alias("m"))
    overall = train.select(F.percentile(F.col("num_hours").cast("double"), 0.5)).first()[0]
    scored = model.predict(clean.where(F.year("date") == 2024))
    assert scored.where(F.col("predicted_hours").isNull()).count() == 0
    known = scored.where(F.col("num_hours").isNotNull()).join(medians.where(F.col("engineer").isNotNull()), "engineer", "left")
    mae, base = known.select(
        F.avg(F.abs(F.col("predicted_hours") - F.col("num_hours"))),
        F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("num_hours"))),
    ).first()
    assert mae <= 1.05 * base


def test_hours_job_scores_every_2024_row(spark, sf0001):
    out = model_jobs.hours_estimate_model(spark, sf0001)
    n_2024 = clean_tickets(read_tickets(spark, sf0001)).where(F.year("date") == 2024).count()
    assert out.columns == ["jira_ticket_id", "engineer", "date", "predicted_hours"]
    assert out.count() == n_2024
    assert out.where(F.col("predicted_hours").isNull()).count() == 0


def test_completion_classifier_is_calibrated(spark, sf001):
    """Held-out log loss no worse than always predicting the training rate."""
    scored = model_jobs.completion_classifier(spark, sf001)
    clean = clean_tickets(read_tickets(spark, sf001))
    assert scored.count() == clean.count()
    scored = scored.where(F.col("completed").isNotNull() & (F.year("date") == 2024))
    rate = clean.where(F.year("date").between(2022, 2023) & F.col("completed").isNotNull()).select(
        F.avg(F.col("completed").cast("double"))
    ).first()[0]
    y = F.col("completed").cast("double")
    p = F.least(F.greatest(F.col("completed_probability"), F.lit(1e-9)), F.lit(1 - 1e-9))
    loss, base = scored.select(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))),
        F.avg(-(y * math.log(rate) + (1 - y) * math.log(1 - rate))),
    ).first()
    assert loss <= base + 0.01


def test_completion_features_take_non_finite_hours_as_missing(spark, sf0001):
    clean = clean_tickets(read_tickets(spark, sf0001)).limit(3).withColumn("num_hours", F.lit(float("nan")).cast("float"))
    got = models.completion_features(clean).select("f_hours", "f_hours_missing").distinct().collect()
    assert [tuple(r) for r in got] == [(0.0, 1.0)]
