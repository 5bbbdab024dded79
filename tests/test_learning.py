"""Learning queries are evaluated on held-out months."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import learning
from support import data_dir


def test_crime_forecast_beats_repeating_the_last_month(spark):
    rows = learning.forecast_monthly_crimes(spark, data_dir("sf0.01")).collect()
    by_month = {(r["crimeType"], r["year"] * 12 + r["month"]): r for r in rows}
    coming = max(idx for _, idx in by_month)
    kinds = {kind for kind, _ in by_month}
    assert len(rows) == len(kinds) * 13 and all(r["forecast"] >= 0 for r in rows)
    assert all(by_month[kind, coming]["crimes"] is None for kind in kinds)
    scored = [(r["absError"], abs(r["crimes"] - by_month[kind, idx - 1]["crimes"]))
              for (kind, idx), r in by_month.items() if coming - 12 < idx < coming]
    assert sum(error for error, _ in scored) < 0.95 * sum(repeated for _, repeated in scored)


def test_exceedance_predictions_are_probabilities(spark):
    out = learning.predict_norm_exceedance(spark, data_dir("sf0.01"))
    row = out.agg(F.count(F.lit(1)).alias("n"), F.min("probability").alias("lo"), F.max("probability").alias("hi"),
                  F.avg((F.col("exceeded") == F.col("predicted")).cast("double")).alias("acc")).first()
    assert row["n"] > 0 and 0.0 <= row["lo"] <= row["hi"] <= 1.0
    assert row["acc"] >= 0.5
