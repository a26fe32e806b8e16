"""Learning from the clean ticket table with Spark MLlib.

Features are plain columns computed by Spark expressions; the engineer enters
as target statistics from the training rows (a grouped aggregate joined
back, one row per engineer), so no categorical feature grows with the
number of names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.effort import row_lines, row_revenue


def row_features(clean: DataFrame) -> DataFrame:
    """Numeric per-row features from the cleaned columns, NULL-safe."""
    messages = F.col("num_slack_messages").cast("double")
    return clean.withColumns(
        {
            "f_messages": F.coalesce(messages, F.lit(0.0)),
            "f_messages_missing": messages.isNull().cast("double"),
            "f_completed": F.coalesce(F.col("completed").cast("double"), F.lit(0.5)),
            "f_lines": F.coalesce(row_lines().cast("double"), F.lit(0.0)),
            "f_entries": F.coalesce(F.size("lines_per_repo"), F.lit(0)).cast("double"),
            "f_revenue": F.coalesce(row_revenue(), F.lit(0.0)),
            "f_kpis": F.greatest(F.coalesce(F.size("KPIs"), F.lit(0)), F.lit(0)).cast("double"),
            "f_description": F.coalesce(F.length("ticket_description"), F.lit(0)).cast("double"),
            "f_month": F.coalesce(F.month("date"), F.lit(0)).cast("double"),
            "f_weekday": F.coalesce(F.dayofweek("date"), F.lit(0)).cast("double"),
        }
    )


ROW_FEATURES = [
    "f_messages",
    "f_messages_missing",
    "f_completed",
    "f_lines",
    "f_entries",
    "f_revenue",
    "f_kpis",
    "f_description",
    "f_month",
    "f_weekday",
]


def _year_between(first: int, last: int) -> Column:
    return F.year("date").between(first, last)


@dataclass
class HoursModel:
    """A fitted hours model: engineer statistics, the overall median, the
    gradient-boosted trees, and which of trees or median won on validation."""

    engineer_stats: DataFrame
    overall_median: float
    trees: PipelineModel | None

    @property
    def use_trees(self) -> bool:
        return self.trees is not None

    def predict(self, clean: DataFrame) -> DataFrame:
        scored = _with_engineer_stats(row_features(clean), self.engineer_stats, self.overall_median)
        if self.use_trees:
            scored = self.trees.transform(scored).withColumn("predicted_hours", F.col("prediction"))
        else:
            scored = scored.withColumn("predicted_hours", F.col("f_engineer_median"))
        return scored.withColumn(
            "predicted_hours", F.coalesce(F.col("predicted_hours").cast("double"), F.lit(self.overall_median))
        )

    def save(self, path: str) -> None:
        if self.trees is not None:
            self.trees.write().save(f"{path}/trees")
        self.engineer_stats.write.parquet(f"{path}/engineer_stats")
        spark = self.engineer_stats.sparkSession
        spark.createDataFrame(
            [(self.overall_median, self.use_trees)], "overall_median double, use_trees boolean"
        ).write.parquet(f"{path}/settings")


def engineer_hour_stats(train: DataFrame) -> DataFrame:
    """Median, mean and row count of hours per engineer on training rows."""
    return train.groupBy("engineer").agg(
        F.percentile(F.col("num_hours").cast("double"), 0.5).alias("f_engineer_median"),
        F.avg("num_hours").alias("f_engineer_mean"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("f_engineer_rows"),
    )


def _with_engineer_stats(rows: DataFrame, stats: DataFrame, overall_median: float) -> DataFrame:
    joined = rows.join(stats.where(F.col("engineer").isNotNull()), "engineer", "left")
    return joined.withColumns(
        {
            "f_engineer_median": F.coalesce("f_engineer_median", F.lit(overall_median)),
            "f_engineer_mean": F.coalesce("f_engineer_mean", F.lit(overall_median)),
            "f_engineer_rows": F.coalesce("f_engineer_rows", F.lit(0.0)),
        }
    )


HOURS_FEATURES = ROW_FEATURES + ["f_engineer_median", "f_engineer_mean", "f_engineer_rows"]


def _mae(df: DataFrame, prediction: str) -> float:
    return df.select(F.avg(F.abs(F.col(prediction) - F.col("num_hours")))).first()[0]


def fit_hours_model(clean: DataFrame, first_year: int = 2022, last_year: int = 2023) -> HoursModel:
    """Fit on rows dated ``first_year``..``last_year`` with known hours.

    The trees minimise absolute error. They are refitted on all training
    rows and kept only if, trained on all but the last training year and
    checked on it, they beat the engineer median; otherwise the model
    predicts the engineer median. The Spark driver
    receives only the two validation errors and the overall median.
    """
    train = clean.where(_year_between(first_year, last_year) & F.col("num_hours").isNotNull())
    overall_median = train.select(F.percentile(F.col("num_hours").cast("double"), 0.5)).first()[0] or 0.0

    def trees_on(rows: DataFrame, stats: DataFrame, median: float) -> PipelineModel:
        features = _with_engineer_stats(row_features(rows), stats, median)
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=HOURS_FEATURES, outputCol="features"),
                GBTRegressor(
                    featuresCol="features", labelCol="num_hours", lossType="absolute", maxIter=10, maxDepth=4, seed=7
                ),
            ]
        )
        return pipeline.fit(features.withColumn("num_hours", F.col("num_hours").cast("double")))

    fit_part = train.where(_year_between(first_year, last_year - 1))
    check_part = train.where(F.year("date") == last_year)
    fit_stats = engineer_hour_stats(fit_part)
    fit_median = fit_part.select(F.percentile(F.col("num_hours").cast("double"), 0.5)).first()[0] or overall_median
    check = trees_on(fit_part, fit_stats, fit_median).transform(
        _with_engineer_stats(row_features(check_part), fit_stats, fit_median)
    )
    use_trees = _mae(check, "prediction") < _mae(check, "f_engineer_median")

    stats = engineer_hour_stats(train)
    trees = trees_on(train, stats, overall_median) if use_trees else None
    return HoursModel(stats, overall_median, trees)


def completion_features(clean: DataFrame) -> DataFrame:
    """Messages, hours, lines and revenue as model inputs."""
    rows = row_features(clean)
    # NaN and infinite hours count as missing.
    hours = F.when(F.abs("num_hours") < float("inf"), F.col("num_hours").cast("double"))
    return rows.withColumns(
        {
            "f_hours": F.coalesce(hours, F.lit(0.0)),
            "f_hours_missing": hours.isNull().cast("double"),
            "f_log_lines": F.log1p(F.col("f_lines")),
            "f_log_revenue": F.log1p(F.greatest(F.col("f_revenue"), F.lit(0.0))),
        }
    )


COMPLETION_FEATURES = ["f_messages", "f_messages_missing", "f_hours", "f_hours_missing", "f_log_lines", "f_log_revenue", "f_entries", "f_kpis"]


def fit_completion_classifier(train: DataFrame) -> PipelineModel:
    """Logistic regression of the done flag on messages, hours, lines and
    revenue, over rows whose flag is known."""
    labelled = completion_features(train.where(F.col("completed").isNotNull())).withColumn(
        "label", F.col("completed").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=COMPLETION_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
        ]
    )
    return pipeline.fit(labelled)
