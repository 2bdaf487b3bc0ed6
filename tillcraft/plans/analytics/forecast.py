"""Forecast next year's monthly revenue per channel using seasonal indices and a linear trend."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.numbers import zero_if_null
from tillcraft.plans.analytics.revenue import channel_revenue_monthly
from tillcraft.settings import REPORT_YEAR
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target


def forecast_channel_revenue(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    year: int = REPORT_YEAR + 1,
    coverage: float = 0.8,
    yearly_drift: float = 0.02,
) -> DataFrame:
    """Forecast monthly revenue per channel for ``year`` with a prediction interval, and backtest on the prior year.

    Each phase is trained on all sales before the year it predicts. The interval accounts for noise in the training
    data, which shrinks with volume, and for a relative ``yearly_drift`` of the level, which does not. Publishes
    ``revenue_forecast`` and ``revenue_model`` (the fitted parameters and their mean absolute backtest error).
    """
    workspace = Workspace(spark, source, target)
    step = workspace.step("forecast", year=year, coverage=coverage, drift=yearly_drift)
    month_grid = _month_grid(channel_revenue_monthly(spark, workspace.world), year)
    predictions = materialize(
        _fit_seasonal_trend(month_grid).where(F.col("years_ahead") == 0)
    )

    margin_of_error = NormalDist().inv_cdf((1 + coverage) / 2) * F.hypot(
        F.sqrt("variance"), F.col("predicted") * yearly_drift
    )
    actual = F.when(F.col("phase") == "backtest", F.col("revenue"))
    forecast = predictions.select(
        "channel",
        "month_start",
        "phase",
        actual.alias("actual"),
        "predicted",
        F.greatest(F.col("predicted") - margin_of_error, F.lit(0.0)).alias("band_low"),
        (F.col("predicted") + margin_of_error).alias("band_high"),
    )
    backtest_mae = F.avg(F.abs(actual - F.col("predicted"))).over(
        Window.partitionBy("channel")
    )
    param_cols = ("seasonal_index", "level", "trend_per_year", "dispersion")
    model = predictions.select(
        "channel",
        "phase",
        "month_start",
        *param_cols,
        backtest_mae.alias("backtest_mae"),
    )
    step.replace("revenue_forecast", forecast)
    step.replace("revenue_model", model)
    step.publish()
    return workspace.world["revenue_forecast"]


def _month_grid(monthly_revenue: DataFrame, year: int) -> DataFrame:
    """Build a zero-filled monthly series per channel and phase, from the first training month through the predicted year.

    A channel's series has at most one entry per calendar month, regardless of sales volume.
    """
    month_start = F.make_date("d_year", "d_moy", F.lit(1))
    series = monthly_revenue.groupBy("channel").agg(
        F.map_from_entries(F.collect_list(F.struct(month_start, "revenue"))).alias(
            "series"
        ),
        F.min("d_year").alias("first_year"),
    )
    phases = F.create_map(
        F.lit("backtest"), F.lit(year - 1), F.lit("forecast"), F.lit(year)
    )
    end_month = F.make_date("year", F.lit(12), F.lit(1))
    month_range = F.sequence(
        F.array_min(F.map_keys("series")), end_month, F.expr("INTERVAL 1 MONTH")
    )
    return (
        series.where(F.col("first_year") < year - 1)
        .select("channel", "series", F.explode(phases).alias("phase", "year"))
        .withColumn("month_start", F.explode(month_range))
        .select(
            "channel",
            "phase",
            "month_start",
            (F.year("month_start") - F.col("year")).alias("years_ahead"),
            zero_if_null(F.try_element_at("series", "month_start")).alias("revenue"),
        )
    )


def _fit_seasonal_trend(month_grid: DataFrame) -> DataFrame:
    """Fit ``seasonal_index * (level + trend_per_year * years_ahead)`` to the training months of each series.

    Revenue is a sum over many orders, so its variance is assumed to be proportional to its mean. The prediction
    variance also accounts for estimation error in the seasonal index and trend.
    """
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    # Order the windows so that floating-point summation is deterministic.
    series_window = (
        Window.partitionBy("channel", "phase")
        .orderBy("month_start")
        .rowsBetween(*unbounded_frame)
    )
    month_window = series_window.partitionBy("channel", "phase", F.month("month_start"))
    observed = F.col("past")
    deseasonalized = F.col("adjusted")
    years_ahead = F.col("years_ahead")
    num_obs = F.count(observed).over(series_window)
    mean_years_ahead = zero_if_null(
        F.regr_avgx(deseasonalized, years_ahead).over(series_window)
    )

    seasonal_index = F.coalesce(
        F.try_divide(
            F.avg(observed).over(month_window), F.avg(observed).over(series_window)
        ),
        F.lit(1.0),
    )
    level = (
        zero_if_null(F.avg(deseasonalized).over(series_window))
        - F.col("trend_per_year") * mean_years_ahead
    )
    fitted = F.col("seasonal_index") * (
        F.col("level") + F.col("trend_per_year") * years_ahead
    )
    pearson_chi2 = F.sum(
        F.try_divide((observed - F.col("predicted")) ** 2, "predicted")
    ).over(series_window)
    # Twelve indices and a trend fit 13 months exactly, so with 13 or fewer, fall back to the variance-to-mean ratio.
    fallback_dispersion = F.try_divide(
        F.var_pop(observed).over(series_window), F.avg(observed).over(series_window)
    )
    leverage = 12 / num_obs + zero_if_null(
        F.try_divide(
            mean_years_ahead**2,
            F.regr_sxx(deseasonalized, years_ahead).over(series_window),
        )
    )
    return (
        month_grid.withColumn(
            "past", F.when(years_ahead < 0, F.col("revenue").cast("double"))
        )
        .withColumn("seasonal_index", F.greatest(seasonal_index, F.lit(0.0)))
        .withColumn("adjusted", F.try_divide(observed, "seasonal_index"))
        .withColumn(
            "trend_per_year",
            zero_if_null(F.regr_slope(deseasonalized, years_ahead).over(series_window)),
        )
        .withColumn("level", level)
        .withColumn("predicted", F.greatest(fitted, F.lit(0.0)))
        .withColumn(
            "dispersion",
            F.abs(
                zero_if_null(
                    F.when(num_obs > 13, pearson_chi2 / (num_obs - 13)).otherwise(
                        fallback_dispersion
                    )
                )
            ),
        )
        .withColumn(
            "variance", F.col("dispersion") * F.col("predicted") * (1 + leverage)
        )
    )
