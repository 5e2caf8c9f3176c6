"""Learned models over the run history, trained and applied with Spark MLlib.

Both models use the same attempt features, built with DataFrame expressions:
the job's key style, window settings and number of declared sources, the run
mode, calendar features of the partition key, and how the job fared on earlier
days. Training and scoring are distributed; only a cut-off day and two means reach
the driver. The models learn from the older attempts and are judged on the newest
fifth, as they would be in use; every attempt is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partwise.functions.keys import parse_key, to_date_strict
from partwise.session import scratch_path

CATEGORICAL = ("key_style", "mode", "placement")
NUMERIC = (
    "lag0",
    "lookback0",
    "reprocess0",
    "n_sources",
    "has_range",
    "key_weekday",
    "key_day",
    "key_month",
    "job_fail_rate",
    "job_mean_sec",
)


def attempt_features(results: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per distinct partition attempt with its job's features.

    ``run_day`` is the day in the execution id. ``held_out`` marks attempts after the
    day by which four fifths were made; those without a day are not held out.
    """
    spec = jobs.select(
        "job_id",
        F.lower(F.trim("key_style")).alias("key_style"),
        F.coalesce("lag", F.lit(0)).cast("double").alias("lag0"),
        F.coalesce("lookback", F.lit(0)).cast("double").alias("lookback0"),
        F.coalesce("reprocess", F.lit(False)).cast("double").alias("reprocess0"),
        F.coalesce(F.size("sources"), F.lit(0)).cast("double").alias("n_sources"),
        (F.col("start_key").isNotNull() & (F.col("start_key") != "190001")).cast("double").alias("has_range"),
        F.coalesce("placement", F.lit("by_value")).alias("placement"),
    )
    day = parse_key(F.col("partition"))
    run_day = to_date_strict(F.regexp_extract("execution_id", r"^exec_(\d{8})_", 1), "yyyyMMdd")
    attempts = results.distinct().where(F.col("partition").isNotNull()).withColumn("run_day", run_day)
    last = attempts.agg(F.percentile_approx(F.unix_date("run_day"), 0.8)).first()[0]
    return attempts.join(spec, "job_id").select(
        "execution_id",
        "job_id",
        "partition",
        F.coalesce("mode", F.lit("unknown")).alias("mode"),
        "status",
        "elapsed_sec",
        "key_style",
        "placement",
        "lag0",
        "lookback0",
        "reprocess0",
        "n_sources",
        "has_range",
        F.coalesce(F.dayofweek(day), F.lit(0)).cast("double").alias("key_weekday"),
        F.coalesce(F.dayofmonth(day), F.lit(0)).cast("double").alias("key_day"),
        F.coalesce(F.month(day), F.lit(0)).cast("double").alias("key_month"),
        "run_day",
        F.coalesce(F.unix_date("run_day") > F.lit(last), F.lit(False)).alias("held_out"),
    )


def with_job_history(features: DataFrame) -> DataFrame:
    """Add each job's failure rate and mean seconds over the days before the attempt.

    Both are smoothed towards the rate and mean of all training attempts, which
    stand alone where a job has no earlier day. A job has one row for each day here,
    however many partitions it loads.
    """
    train = features.where(~F.col("held_out"))
    failed = (F.col("status") == "Failed").cast("double")
    overall = train.agg(F.avg(failed).alias("r"), F.avg("elapsed_sec").alias("s")).first()
    rate0, sec0 = float(overall["r"] or 0.0), float(overall["s"] or 0.0)
    prior = 5.0
    daily = features.where("run_day is not null").groupBy("job_id", "run_day").agg(
        F.sum(failed).alias("_f"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("elapsed_sec").alias("_s"),
        F.count("elapsed_sec").alias("_ns"),
    )
    before = Window.partitionBy("job_id").orderBy("run_day").rowsBetween(Window.unboundedPreceding, -1)
    past = daily.select("job_id", "run_day", *(F.sum(c).over(before).alias(c) for c in ("_f", "_n", "_s", "_ns")))
    return (
        features.join(past, ["job_id", "run_day"], "left")
        .withColumn(
            "job_fail_rate",
            (F.coalesce("_f", F.lit(0.0)) + F.lit(prior * rate0)) / (F.coalesce("_n", F.lit(0)) + F.lit(prior)),
        )
        .withColumn(
            "job_mean_sec",
            (F.coalesce("_s", F.lit(0.0)) + F.lit(prior * sec0)) / (F.coalesce("_ns", F.lit(0)) + F.lit(prior)),
        )
        .drop("_f", "_n", "_s", "_ns")
    )


def fit_and_store(pipeline: Pipeline, train: DataFrame, label: str) -> PipelineModel:
    """Fit, save the model below the shared folder, and return the stored copy.

    The stored model is the artifact a scheduler would load; scoring with it
    also keeps the training summary (which references the session) out of
    the tasks.
    """
    model = pipeline.fit(train)
    path = scratch_path(train.sparkSession, f"model_{label}")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _feature_stages() -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features", handleInvalid="keep"
    )
    return [*indexers, encoder, assembler]


def failure_model(features: DataFrame) -> DataFrame:
    """Probability that each attempt fails, from a logistic regression.

    Trained on the older attempts; returns every attempt
    with ``failed`` (observed), ``p_fail`` and ``held_out``.
    """
    data = with_job_history(features).withColumn("label", (F.col("status") == "Failed").cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = fit_and_store(Pipeline(stages=[*_feature_stages(), lr]), data.where(~F.col("held_out")), "failure")
    scored = model.transform(data)
    p_fail = F.get(vector_to_array("probability"), 1)
    return scored.select(
        "execution_id",
        "job_id",
        "partition",
        (F.col("label") == 1.0).alias("failed"),
        p_fail.alias("p_fail"),
        "held_out",
    )


def time_model(features: DataFrame) -> DataFrame:
    """Predicted load seconds of each attempt, from a linear regression.

    Trained on every attempt with a recorded time (failed attempts also hold
    a slot for their duration), outside the evaluation set; returns every
    timed attempt with ``elapsed_sec`` (observed),
    ``predicted_sec`` and ``held_out``.
    """
    data = with_job_history(features).where(F.col("elapsed_sec").isNotNull()).withColumn("label", F.col("elapsed_sec"))
    reg = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0)
    train = data.where(~F.col("held_out"))
    model = fit_and_store(Pipeline(stages=[*_feature_stages(), reg]), train, "load_time")
    return model.transform(data).select(
        "execution_id", "job_id", "partition", "elapsed_sec", F.col("prediction").alias("predicted_sec"), "held_out"
    )
