"""Forecast daily sales per country and category.

A forecast is the series' level times a day-of-week seasonal index. Seasonality is pooled across series, because most
are too sparse to estimate their own. The level is an exponentially weighted mean of all earlier days. Its half-life
is selected by backtesting on the last weeks before the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    get,
    lit,
    sequence,
    transform,
)

from tillroll.defaults import FORECAST_FROM
from tillroll.history.current import current_sales
from tillroll.layers.bronze import Bronze
from tillroll.operators.frames import union_by_name
from tillroll.storage.scratch import materialize

HORIZON_DAYS = 28
HALF_LIVES = (7, 14, 28, 56, 112)
_SERIES_KEYS = ("country", "category")
# Sentinel for an unknown date, so it is excluded when estimating seasonality and the first sale date.
_PLACEHOLDER_DATE = date(1970, 1, 1)


def forecast_sales(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``actual_sales`` and ``forecast_sales`` per series and horizon day, fitted only on pre-cutoff data."""
    counts = (
        sales.dropna(subset="sale_date")
        .groupBy(*_SERIES_KEYS, "sale_date")
        .agg(F.count("*").alias("sales"))
    )
    daily_sales = materialize(counts, "daily")
    history = daily_sales.where(
        (col("sale_date") > _PLACEHOLDER_DATE) & (col("sale_date") < cutoff)
    )
    weekday_stats = (
        history.groupBy(F.weekday("sale_date"))
        .agg(F.sum("sales"), F.min("sale_date"))
        .collect()
    )
    seasonality = _weekday_seasonality(
        {weekday: total for weekday, total, _ in weekday_stats}
    )
    first_day = min((min_date for _, _, min_date in weekday_stats), default=cutoff)

    def forecast_from(start: date, half_lives: tuple[int, ...]) -> DataFrame:
        levels = array(
            *(
                _smoothed_level(first_day, start, half_life, seasonality)
                for half_life in half_lives
            )
        )
        forecast_dates = sequence(lit(start), lit(start + timedelta(horizon - 1)))
        levels_df = (
            daily_sales.where(col("sale_date") < start)
            .groupBy(*_SERIES_KEYS)
            .agg(levels.alias("levels"))
        )
        seasonal_index = get(lit(seasonality), F.weekday("sale_date"))
        forecasts = levels_df.withColumn(
            "sale_date", explode(forecast_dates)
        ).withColumn(
            "forecasts", transform("levels", lambda level: level * seasonal_index)
        )
        return (
            union_by_name(forecasts, daily_sales.where(col("sale_date") >= start))
            .groupBy(*_SERIES_KEYS, "sale_date")
            .agg(
                coalesce(F.sum("sales"), lit(0)).alias("actual_sales"),
                F.max("forecasts").alias("forecasts"),
            )
            .where(col("forecasts").isNotNull())
        )

    squared_errors = (
        F.sum((col("forecasts")[i] - col("actual_sales")) ** 2)
        for i in range(len(HALF_LIVES))
    )
    backtest_errors = (
        forecast_from(cutoff - timedelta(horizon), HALF_LIVES)
        .agg(*squared_errors)
        .first()
    )
    _, best_half_life = min(
        zip((error or 0.0 for error in backtest_errors), HALF_LIVES, strict=True)
    )
    return forecast_from(cutoff, (best_half_life,)).select(
        *_SERIES_KEYS,
        "sale_date",
        "actual_sales",
        col("forecasts")[0].alias("forecast_sales"),
    )


def _weekday_seasonality(sales_by_weekday: dict[int, int]) -> list[float]:
    """Return each weekday's sales relative to the mean, Monday first, with add-one smoothing to avoid zeros."""
    smoothed_sales = [1 + sales_by_weekday.get(weekday, 0) for weekday in range(7)]
    return [7 * count / sum(smoothed_sales) for count in smoothed_sales]


def _smoothed_level(
    first_day: date, start: date, half_life: int, seasonality: list[float]
) -> Column:
    """Build the aggregate expression for a series' level from the days before ``start``. Missing days count as 0."""
    decay = 0.5 ** (1 / half_life)
    lags = range(1, (start - first_day).days + 1)
    exposure = sum(
        decay**lag * seasonality[(start - timedelta(lag)).weekday()] for lag in lags
    )
    days_ago = datediff(lit(start), "sale_date")
    weight = lit(decay) ** days_ago
    return F.sum(col("sales") * weight) / (exposure or 1.0)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = FORECAST_FROM,
) -> DataFrame:
    """Forecast four weeks of daily sales from ``cutoff`` per country and category, alongside the actuals."""
    return forecast_sales(
        current_sales(Bronze.of(spark, data_dir, warehouse_dir)), cutoff
    )
