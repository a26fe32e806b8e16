"""Jobs that learn from the clean ticket table."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import models
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.sources import output_path, read_tickets


def hours_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the hours model on 2022-2023 rows, save it, and predict hours for
    every 2024 row."""
    clean = clean_tickets(read_tickets(spark, tables_dir))
    model = models.fit_hours_model(clean, 2022, 2023)
    model.save(output_path(spark, "hours_model"))
    scored = model.predict(clean.where(F.year("date") == 2024))
    return scored.select("jira_ticket_id", "engineer", "date", "predicted_hours")


def completion_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the done-flag classifier on 2022-2023 rows, save it, and score
    every row: predicted flag and probability next to the known flag."""
    clean = clean_tickets(read_tickets(spark, tables_dir))
    model = models.fit_completion_classifier(clean.where(F.year("date").between(2022, 2023)))
    model.write().save(output_path(spark, "completion_model"))
    scored = model.transform(models.completion_features(clean))
    return scored.select(
        "jira_ticket_id",
        "engineer",
        "date",
        "completed",
        (F.col("prediction") == 1.0).alias("predicted_completed"),
        vector_to_array("probability")[1].alias("completed_probability"),
    )
