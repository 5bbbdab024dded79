"""Learning from the warehouse: crime count forecasts and norm-exceedance predictions.

Both build lag features with equi-joins on a month index (the series are bounded by the
calendar), train a Spark MLlib model on earlier months and score the latest months that
were held out, so accuracy is measured on months the model has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import month_index
from starmart.plans.cases import month_of, year_of
from starmart.plans.model import StarModel

CRIME_LAGS = (1, 2, 3, 12)
AIR_LAGS = (1, 2, 12)
HOLDOUT_MONTHS = 12


def with_lags(series: DataFrame, keys: list[str], value: str, lags: tuple[int, ...], fill: float | None) -> DataFrame:
    """Add ``lag<k>`` = ``value`` of the same series ``k`` months earlier (by ``idx``)."""
    out = series
    for k in lags:
        prev = series.select(*keys, (F.col("idx") + k).alias("idx"), F.col(value).alias(f"lag{k}"))
        out = out.join(prev, keys + ["idx"], "left")
        if fill is not None:
            out = out.withColumn(f"lag{k}", F.coalesce(F.col(f"lag{k}"), F.lit(fill)))
    return out


def _split(df: DataFrame, holdout: int) -> tuple[DataFrame, DataFrame, int]:
    last = df.agg(F.max("idx").alias("m")).first()["m"]
    cut = (last or 0) - holdout
    return df.where(F.col("idx") <= cut), df.where(F.col("idx") > cut), cut


def monthly_series(counts: DataFrame) -> DataFrame:
    """(crimeType, idx, crimes) for every category and month of the counts and the month after
    them, 0 where a category had no crimes and NULL in that coming month."""
    counts = counts.withColumn("idx", month_index("year", "month")).select("crimeType", "idx", "crimes").checkpoint()
    span = F.broadcast(counts.agg(F.min("idx").alias("first"), F.max("idx").alias("last")))
    months = counts.select("crimeType").distinct().join(span).select(
        "crimeType", "last", F.explode(F.sequence("first", F.col("last") + 1)).alias("idx"))
    known = F.when(F.col("idx") <= F.col("last"), F.coalesce("crimes", F.lit(0.0)))
    return months.join(counts, ["crimeType", "idx"], "left").select("crimeType", "idx", known.alias("crimes"))


def forecast_monthly_crimes(spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Forecast crimes per category for the month after the data and for the months before it.

    A linear regression on the counts 1, 2, 3 and 12 months earlier and their yearly mean is
    trained on the months before the last `holdout` ones that have a full year of history.  The
    held-out months come with actual crimes and the forecast's error, the coming month without."""
    counts = StarModel.from_dir(spark, data_dir).crime_counts.groupBy("crimeType", "year", "month").agg(
        F.sum("count").cast("double").alias("crimes"))
    series = monthly_series(counts)
    year_before = Window.partitionBy("crimeType").orderBy("idx").rowsBetween(-12, -1)
    feats = with_lags(series.withColumn("yearMean", F.avg("crimes").over(year_before)), ["crimeType"], "crimes",
                      CRIME_LAGS, None).dropna(subset=[f"lag{k}" for k in CRIME_LAGS]).checkpoint()
    train, test, _ = _split(feats, holdout + 1)
    if train.isEmpty():
        raise ValueError(f"a forecast needs more than {holdout + 12} months of crimes")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"lag{k}" for k in CRIME_LAGS] + ["yearMean"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="crimes", regParam=0.1),
    ]).fit(train)
    forecast = F.greatest(F.col("prediction"), F.lit(0.0))
    return model.transform(test).select(
        "crimeType", year_of(F.col("idx")).alias("year"), month_of(F.col("idx")).alias("month"),
        F.col("crimes").cast("long").alias("crimes"), forecast.alias("forecast"),
        F.abs(forecast - F.col("crimes")).alias("absError"),
    )


def predict_norm_exceedance(spark: SparkSession, data_dir: str, holdout: int = 24) -> DataFrame:
    """Per held-out month and tracked pollutant: whether the mean exceeded the norm, the
    predicted flag and its probability, from earlier months' means (logistic regression)."""
    model = StarModel.from_dir(spark, data_dir)
    types = F.broadcast(model.d_air_pollution_type.select(F.col("id").cast("int").alias("pos"), "pollutionType", "norm"))
    means = model.air_means_long.join(types, "pos").withColumn("idx", month_index("year", "month"))
    labelled = means.where(F.col("mean").isNotNull()).withColumn(
        "label", (F.col("mean") > F.col("norm")).cast("double"))
    feats = with_lags(labelled.select("pos", "idx", "year", "month", "pollutionType", "norm", "mean", "label"),
                      ["pos"], "mean", AIR_LAGS, None)
    ratio_cols = []
    for k in AIR_LAGS:
        # Earlier means relative to the norm; a missing month falls back to the norm itself.
        feats = feats.withColumn(f"ratio{k}", F.coalesce(F.col(f"lag{k}"), F.col("norm")) / F.col("norm"))
        ratio_cols.append(f"ratio{k}")
    train, test, _ = _split(feats, holdout)
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=ratio_cols, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]).fit(train.checkpoint())
    scored = fitted.transform(test)
    return scored.select(
        "year", "month", "pollutionType", (F.col("label") > 0).alias("exceeded"),
        (F.col("prediction") > 0).alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )
