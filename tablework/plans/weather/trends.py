"""The six trend serving tables built from the curated readings.

Readings have two decimal places, so all statistics are derived from exact integer totals in hundredths.
These partial aggregates can be rolled up, so two scans of the readings feed all six tables, and the rounded
results do not depend on Spark's summation order.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import WIDE_INTEGER, rounded_ratio, sum_or_zero
from tablework.functions.times import day_name, season, utc_date
from tablework.plans.weather.ingest import MEASURES, read_curated
from tablework.session import run_concurrently, materialize
from tablework.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

MONTH_KEY = ("city", "year", "month")

# Maps each partial aggregate column to the function that merges it across groups.
_ROLLUP_FUNCTIONS = {
    "n": F.sum,
    "rainy": F.sum,
    "temperature_sum": F.sum,
    "temperature_squares": F.sum,
    "temperature_min": F.min,
    "temperature_max": F.max,
    "rain_sum": F.sum,
    "rain_max": F.max,
    "precipitation_sum": F.sum,
    "first_at": F.min,
    "last_at": F.max,
}


def aggregate_by_month(readings: DataFrame) -> DataFrame:
    """Aggregate readings by city and calendar month."""
    return _aggregate_readings(readings, *MONTH_KEY)


def aggregate_by_week_hour(readings: DataFrame) -> DataFrame:
    """Aggregate readings by city, day of week and hour of day."""
    day_of_week = F.dayofweek(utc_date("timestamp")).alias("day_of_week")
    return _aggregate_readings(
        readings, "city", day_of_week, F.col("hour").alias("hour_of_day")
    )


def compute_monthly_trends(months: DataFrame) -> DataFrame:
    """Compute temperature and rain statistics per city and month from :func:`aggregate_by_month` output."""
    return months.select(
        *MONTH_KEY,
        *_temperature_stats(),
        _temperature_stddev().alias("stddev_temperature"),
        _from_hundredths("rain_sum").alias("total_rain_mm"),
        _mean("rain_sum", 4).alias("avg_rain_per_hour"),
        _from_hundredths("rain_max").alias("max_rain_per_hour"),
        _from_hundredths("precipitation_sum").alias("total_precipitation_mm"),
        *_rain_frequency("rain_percentage"),
    )


def compute_seasonal_trends(months: DataFrame) -> DataFrame:
    """Compute statistics per city, year and season. December belongs to the winter of its own calendar year."""
    return _roll_up_totals(
        months, "city", "year", season("month").alias("season")
    ).select(
        "city",
        "year",
        "season",
        *_temperature_stats(),
        _from_hundredths("rain_sum").alias("total_rain_mm"),
        *_rain_frequency("rain_percentage"),
    )


def compute_hourly_patterns(week_hours: DataFrame) -> DataFrame:
    """Compute temperature and rain statistics per city and hour of day from :func:`aggregate_by_week_hour` output."""
    return _roll_up_totals(week_hours, "city", "hour_of_day").select(
        "city",
        "hour_of_day",
        _mean("temperature_sum", 2).alias("avg_temperature"),
        _mean("rain_sum", 4).alias("avg_rain"),
        _mean("precipitation_sum", 4).alias("avg_precipitation"),
        *_rain_frequency("rain_probability"),
    )


def compute_weekday_patterns(week_hours: DataFrame) -> DataFrame:
    """Compute temperature and rain statistics per city and day of week (Sunday = 1)."""
    return _roll_up_totals(week_hours, "city", "day_of_week").select(
        "city",
        "day_of_week",
        day_name("day_of_week").alias("day_name"),
        _mean("temperature_sum", 2).alias("avg_temperature"),
        _mean("rain_sum", 4).alias("avg_rain"),
        *_rain_frequency("rain_probability"),
    )


def compute_temperature_extremes(months: DataFrame) -> DataFrame:
    """Compute the temperature minimum, maximum and range per city and month."""
    return months.select(
        *MONTH_KEY,
        _from_hundredths("temperature_min").alias("coldest_temp"),
        _from_hundredths("temperature_max").alias("hottest_temp"),
        ((F.col("temperature_max") - F.col("temperature_min")) / 100).alias(
            "temp_range"
        ),
    )


def compute_overall_summary(months: DataFrame) -> DataFrame:
    """Summarize the full history in one row. The key is constant, so each refresh overwrites the previous row."""
    return (
        _roll_up_totals(months)
        .fillna(0, ["n", "rainy"])
        .select(
            F.lit(1).cast("long").alias("id"),
            F.col("first_at").alias("start_date"),
            F.col("last_at").alias("end_date"),
            *_temperature_stats(),
            _temperature_stddev().alias("stddev_temperature"),
            _from_hundredths("rain_sum").alias("total_rain_mm"),
            _mean("rain_sum", 4).alias("avg_rain_per_hour"),
            _from_hundredths("rain_max").alias("max_rain_hour"),
            *_rain_frequency("rain_percentage", rainy_name="total_rainy_hours"),
        )
    )


@dataclass(frozen=True)
class TrendTable:
    """A serving table definition: keys, schema, aggregation and the transform from aggregates to output rows."""

    keys: tuple[str, ...]
    columns: str
    totals: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


TREND_TABLES = {
    "monthly_trends": TrendTable(
        MONTH_KEY,
        "city string, year int, month int, avg_temperature double, min_temperature double, "
        "max_temperature double, stddev_temperature double, total_rain_mm double, avg_rain_per_hour double, "
        "max_rain_per_hour double, total_precipitation_mm double, rainy_hours bigint, total_hours bigint, "
        "rain_percentage double",
        aggregate_by_month,
        compute_monthly_trends,
    ),
    "seasonal_trends": TrendTable(
        ("city", "year", "season"),
        "city string, year int, season string, avg_temperature double, min_temperature double, "
        "max_temperature double, total_rain_mm double, rainy_hours bigint, total_hours bigint, "
        "rain_percentage double",
        aggregate_by_month,
        compute_seasonal_trends,
    ),
    "hourly_patterns": TrendTable(
        ("city", "hour_of_day"),
        "city string, hour_of_day int, avg_temperature double, avg_rain double, avg_precipitation double, "
        "rainy_hours bigint, total_hours bigint, rain_probability double",
        aggregate_by_week_hour,
        compute_hourly_patterns,
    ),
    "dow_patterns": TrendTable(
        ("city", "day_of_week"),
        "city string, day_of_week int, day_name string, avg_temperature double, avg_rain double, "
        "rainy_hours bigint, total_hours bigint, rain_probability double",
        aggregate_by_week_hour,
        compute_weekday_patterns,
    ),
    "temp_extremes": TrendTable(
        MONTH_KEY,
        "city string, year int, month int, coldest_temp double, hottest_temp double, temp_range double",
        aggregate_by_month,
        compute_temperature_extremes,
    ),
    "overall_summary": TrendTable(
        ("id",),
        "id bigint, start_date timestamp, end_date timestamp, avg_temperature double, "
        "min_temperature double, max_temperature double, stddev_temperature double, total_rain_mm double, "
        "avg_rain_per_hour double, max_rain_hour double, total_rainy_hours bigint, total_hours bigint, "
        "rain_percentage double",
        aggregate_by_month,
        compute_overall_summary,
    ),
}


def open_trend_table(spark: SparkSession, serving_path: str, name: str) -> KeyedTable:
    """Open one of :data:`TREND_TABLES` under ``serving_path``."""
    spec = TREND_TABLES[name]
    return KeyedTable(spark, f"{serving_path}/{name}", spec.columns, spec.keys)


def refresh_trend_tables(
    spark: SparkSession, curated_path: str, serving_path: str
) -> DataFrame:
    """Upsert all six trend tables from the curated readings and return a summary row for each table."""
    readings = read_curated(spark, curated_path)
    aggregations = (aggregate_by_month, aggregate_by_week_hour)
    scan_tasks = [
        partial(materialize, aggregate(readings)) for aggregate in aggregations
    ]
    totals = dict(zip(aggregations, run_concurrently(spark, *scan_tasks)))

    def log_history_stats() -> None:
        history = (
            _roll_up_totals(totals[aggregate_by_month])
            .select("n", "first_at", "last_at")
            .first()
        )
        log.info(
            "The history has %d readings from %s to %s.",
            history.n or 0,
            history.first_at,
            history.last_at,
        )

    def refresh_table(name: str, spec: TrendTable) -> DataFrame:
        table = open_trend_table(spark, serving_path, name)
        table.upsert(spec.rows(totals[spec.totals]))
        return _summarize_table(name, table.read())

    refresh_tasks = [
        partial(refresh_table, name, spec) for name, spec in TREND_TABLES.items()
    ]
    _, *summaries = run_concurrently(spark, log_history_stats, *refresh_tasks)
    return reduce(DataFrame.union, summaries)


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    df = df.withColumnRenamed("total_rainy_hours", "rainy_hours")
    sums = [
        (
            sum_or_zero(column) if column in df.columns else F.lit(None).cast("long")
        ).alias(column)
        for column in ("total_hours", "rainy_hours")
    ]
    return df.agg(
        F.lit(name).alias("table_name"), F.count("*").alias("row_count"), *sums
    )


def _aggregate_readings(readings: DataFrame, *keys: Column | str) -> DataFrame:
    temperature, rain, precipitation = (
        F.rint(F.col(name) * 100).cast("long") for name in MEASURES
    )
    agg_inputs = {
        "n": F.lit(1),
        "rainy": F.col("is_rain"),
        "temperature_sum": temperature,
        "temperature_squares": temperature * temperature,
        "temperature_min": temperature,
        "temperature_max": temperature,
        "rain_sum": rain,
        "rain_max": rain,
        "precipitation_sum": precipitation,
        "first_at": F.col("timestamp"),
        "last_at": F.col("timestamp"),
    }
    totals = _roll_up_totals(readings.withColumns(agg_inputs), *keys)
    # The sum of squares fits in a long for one city, but may overflow across all cities.
    return totals.withColumn(
        "temperature_squares", F.col("temperature_squares").cast(WIDE_INTEGER)
    )


def _roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *[aggregate(name).alias(name) for name, aggregate in _ROLLUP_FUNCTIONS.items()]
    )


def _from_hundredths(hundredths_col: str) -> Column:
    return F.col(hundredths_col) / 100


def _mean(hundredths_col: str, decimals: int) -> Column:
    return rounded_ratio(F.col(hundredths_col), F.col("n") * 100, decimals)


def _temperature_stats() -> list[Column]:
    return [
        _mean("temperature_sum", 2).alias("avg_temperature"),
        _from_hundredths("temperature_min").alias("min_temperature"),
        _from_hundredths("temperature_max").alias("max_temperature"),
    ]


def _temperature_stddev() -> Column:
    n = F.col("n").cast(WIDE_INTEGER)
    total = F.col("temperature_sum").cast(WIDE_INTEGER)
    variance_numerator = (n * F.col("temperature_squares") - total * total).cast(
        "double"
    )
    return (
        F.floor(
            F.sqrt(F.try_divide(variance_numerator, (n * (n - 1)).cast("double"))) + 0.5
        )
        / 100
    )


def _rain_frequency(
    percentage_name: str, rainy_name: str = "rainy_hours"
) -> list[Column]:
    return [
        F.col("rainy").alias(rainy_name),
        F.col("n").alias("total_hours"),
        rounded_ratio(F.col("rainy") * 100, F.col("n"), 2).alias(percentage_name),
    ]
