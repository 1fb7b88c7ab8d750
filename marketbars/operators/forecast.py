"""Volatility of the next bars, learned from all tickers' histories.

A ticker's coming volatility lies between what it was lately, over longer
stretches, and what is usual for all tickers; a linear model learns how much of
each to take.  The model is a saved pipeline that later runs load again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.indicators import annualise
from marketbars.operators.indicators import series_window, trailing, volatility

AHEAD = 20
# Rows over which past volatility is measured, besides the usual 30.
PAST = (10, 90, 250)
FEATURES = ["volatility_30d", *[f"_past_{rows}" for rows in PAST]]


def with_outlook(bars: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Bars with past volatilities, and the `actual` one of the next `ahead` rows, known on `_known_on`.

    `actual` is NULL when fewer rows follow.
    """
    rows = volatility(bars)
    coming = series_window().rowsBetween(1, ahead)
    last = F.lead("date", ahead).over(series_window())
    past = {f"_past_{n}": annualise(F.stddev_samp("daily_return").over(trailing(n))) for n in PAST}
    later = annualise(F.stddev_samp("daily_return").over(coming))
    return rows.withColumns({**past, "_known_on": last, "actual": F.when(last.isNotNull(), later)})


def learn_volatility(bars: DataFrame, before: str) -> PipelineModel:
    """Fit the forecast on everything that was known before a day."""
    known = with_outlook(bars).where((F.col("_known_on") < F.lit(before).cast("date")) & F.col("actual").isNotNull())
    stages = [
        # A young ticker lacks some measures; the usual value stands in for them.
        Imputer(inputCols=FEATURES, outputCols=[f"{name}_filled" for name in FEATURES]),
        VectorAssembler(inputCols=[f"{name}_filled" for name in FEATURES], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="actual", predictionCol="forecast", regParam=1e-6),
    ]
    # Every stage reads all rows, at times more than once; the windows behind them are computed only once.
    known = known.select(*FEATURES, "actual").persist()
    try:
        return Pipeline(stages=stages).fit(known)
    finally:
        known.unpersist()


def forecast_volatility(bars: DataFrame, model: PipelineModel) -> DataFrame:
    """Every bar's `forecast` of the next rows' volatility, from rows up to its own, and what it became (`actual`)."""
    found = model.transform(with_outlook(bars))
    forecast = F.greatest("forecast", F.lit(0.0)).alias("forecast")
    return found.select("ticker", "date", "volatility_30d", forecast, "actual")
