"""Ingest the raw weather archive into the curated readings table."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tablework.functions.numbers import percentage, to_hundredths, nan_to_null
from tablework.functions.times import (
    SECONDS_PER_HOUR,
    epoch_hour,
    parse_offset_timestamp,
    utc_parts,
    format_utc_timestamp,
)
from tablework.operators.reshaping import (
    evaluate_once,
    explode_range,
    stack,
    fill_missing_groups,
)
from tablework.operators.windows import trailing_by_period
from tablework.session import materialize, get_task_count
from tablework.sources.csv_files import publish_csv, read_csv
from tablework.sources.versions import publish_parquet, read_published

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = (
    "city string, date_text string, temperature_2m double, rain double, precipitation double, "
    "relative_humidity_2m double, surface_pressure double"
)
CURATED_SCHEMA = (
    "city string, timestamp timestamp, temperature_2m double, rain double, precipitation double, "
    "year int, month int, day int, hour int, is_rain int, "
    "temp_prev_hour double, temp_change double, temp_3h_avg double, rain_3h_sum double"
)
MEASURES = ("temperature_2m", "rain", "precipitation")

# Exclusive bounds for a valid reading: min and max temperature (Celsius) and max hourly precipitation (mm).
COLDEST, HOTTEST, WETTEST = -30, 40, 200

# The trailing window covers the current row and this many preceding rows.
LOOKBACK_ROWS = 3

_HOURS_PER_WEEK = 7 * 24


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse valid dates into timestamps, convert NaN to null, and fill missing rain and precipitation with 0."""
    return evaluate_once(
        archive, "timestamp", parse_offset_timestamp("date_text")
    ).select(
        "city",
        "timestamp",
        nan_to_null("temperature_2m").alias("temperature_2m"),
        *[
            F.coalesce(nan_to_null(name), F.lit(0.0)).alias(name)
            for name in ("rain", "precipitation")
        ],
    )


def deduplicate_readings(archive: DataFrame) -> DataFrame:
    """Drop incomplete rows and keep the lowest reading per city and timestamp, before range validation."""
    return _deduplicate_with_counts(parse_archive(archive).dropna()).drop("copies")


def is_within_limits() -> Column:
    """Return a predicate that checks whether a deduplicated reading is physically plausible."""
    temperature, rain, precipitation = map(F.col, MEASURES)
    return (
        (temperature > COLDEST)
        & (temperature < HOTTEST)
        & (F.least(rain, precipitation) >= 0)
        & (F.greatest(rain, precipitation) < WETTEST)
    )


def filter_valid_readings(deduplicated: DataFrame) -> DataFrame:
    """Keep in-range readings, round them to two decimals, and add calendar columns and the rain flag."""
    return deduplicated.filter(is_within_limits()).select(
        "city",
        "timestamp",
        *[(to_hundredths(name) / 100).alias(name) for name in MEASURES],
        *[part.alias(name) for name, part in utc_parts("timestamp").items()],
        (F.greatest("rain", "precipitation") > 0).cast("int").alias("is_rain"),
    )


def clean_readings(archive: DataFrame) -> DataFrame:
    """Deduplicate and validate the archive, omitting the trailing features, which the statistics don't need."""
    return filter_valid_readings(deduplicate_readings(archive))


def with_trailing_features(readings: DataFrame) -> DataFrame:
    """Add lagged temperature, temperature change, rolling mean temperature and rolling rain total per city.

    A city has at most one reading per second, so a city-month partition fits in one task regardless of skew.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        previous_temperature = F.lag("temperature_2m").over(window)
        trailing_window = window.rowsBetween(-LOOKBACK_ROWS, 0)
        return {
            "temp_prev_hour": previous_temperature,
            "temp_change": F.coalesce(
                F.col("temperature_2m") - previous_temperature, F.lit(0.0)
            ),
            "temp_3h_avg": F.avg("temperature_2m").over(trailing_window),
            "rain_3h_sum": F.sum("rain").over(trailing_window),
        }

    return trailing_by_period(
        readings,
        ["city"],
        ["year", "month"],
        "timestamp",
        LOOKBACK_ROWS,
        build_features,
    )


def publish_curated(readings: DataFrame, curated_path: str) -> DataFrame:
    """Publish clean readings with their trailing features, partitioned by year and month."""
    return publish_parquet(
        with_trailing_features(readings), curated_path, partition_by=["year", "month"]
    )


def ingest_archive(
    spark: SparkSession, csv_path: str, curated_path: str, multiline: bool = False
) -> DataFrame:
    """Clean the archive's CSV files and publish the result as the curated table.

    Malformed lines are read as rows with a null date and dropped. A rerun overwrites the whole table.
    ``multiline`` allows line breaks in quoted fields, but makes the files non-splittable.
    """
    archive = read_csv(spark, csv_path, ARCHIVE_SCHEMA, multiline)
    observation = Observation()
    curated = publish_curated(
        clean_readings(archive.observe(observation, F.count("*").alias("rows"))),
        curated_path,
    )
    curated_count = curated.count()
    # When the result is empty, Spark prunes its stages from the plan and their observed metrics are lost.
    log.info(
        "Read %d archive rows and kept %d.",
        observation.get["rows"] if curated_count else archive.count(),
        curated_count,
    )
    return curated


def read_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    """Read the latest table version published by :func:`ingest_archive`."""
    return read_published(spark, curated_path, CURATED_SCHEMA)


def audit_archive(archive: DataFrame) -> DataFrame:
    """Count, per city, the raw rows retained and the rows dropped by each cleaning rule."""
    has_timestamp = F.col("timestamp").isNotNull()
    is_complete = has_timestamp & F.col("temperature_2m").isNotNull()
    group_size = F.col("copies")
    outcomes = {
        "bad_timestamp": F.when(~has_timestamp, group_size),
        "no_temperature": F.when(has_timestamp & ~is_complete, group_size),
        "repeated": F.when(is_complete, group_size - 1),
        "out_of_range": F.when(is_complete & ~is_within_limits(), 1),
        "kept": F.when(is_complete & is_within_limits(), 1),
    }
    return (
        _deduplicate_with_counts(parse_archive(archive))
        .groupBy("city")
        .agg(
            F.sum(group_size).alias("all_rows"),
            *[F.sum(count).alias(name) for name, count in outcomes.items()],
        )
        .select(
            "city",
            "all_rows",
            stack("outcome", {name: {"row_count": F.col(name)} for name in outcomes}),
        )
        .filter("row_count > 0")
        .select(
            "city",
            "outcome",
            "row_count",
            percentage("row_count", "all_rows").alias("percentage"),
        )
    )


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample to one row per hour between each city's first and last reading, keeping the earliest in each hour.

    The measures are shuffled only once; missing hours are computed separately and unioned in.
    Readings with a null city produce a series of empty hours over their time range.
    """
    hourly_readings = materialize(_get_first_reading_per_hour(readings))
    series = hourly_readings.dropna(subset="city").unionByName(
        _find_missing_hours(hourly_readings), allowMissingColumns=True
    )
    hour_start = F.timestamp_seconds(F.col("hour_no") * SECONDS_PER_HOUR)
    return series.select(
        "city",
        hour_start.alias("hour_start"),
        F.concat(format_utc_timestamp(hour_start), F.lit("+00:00")).alias("date_text"),
        "readings",
        *MEASURES,
    )


def export_hourly(readings: DataFrame, csv_path: str) -> DataFrame:
    """Write the gap-filled hourly series as CSV in the archive format, so it can be re-ingested."""
    series = resample_hourly(readings)
    null_columns = [
        F.lit(None).cast("double").alias(name)
        for name in ("relative_humidity_2m", "surface_pressure")
    ]
    publish_csv(
        series.select(
            "city", "date_text", *MEASURES, *null_columns, "hour_start", "readings"
        ),
        csv_path,
    )
    return series


def _get_first_reading_per_hour(readings: DataFrame) -> DataFrame:
    """Return the earliest reading per city and ``hour_no``, with that hour's row count in ``readings``.

    Rows are partitioned by city and week, so :func:`_find_missing_hours` shuffles only one row per week. A city has
    at most one reading per second, so a city-week partition fits in one task regardless of skew.
    """
    hour_no = epoch_hour("timestamp")
    partition_keys = ["city", _epoch_week(hour_no)]
    hour_window = Window.partitionBy(*partition_keys, hour_no).orderBy("timestamp")
    unbounded_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        readings.dropna(subset="timestamp")
        .repartition(*partition_keys)
        .withColumns(
            {
                "readings": F.count("*").over(unbounded_window),
                "place": F.row_number().over(hour_window),
            }
        )
        .filter("place = 1")
        .select("city", hour_no.alias("hour_no"), "readings", *MEASURES)
    )


def _find_missing_hours(hourly_readings: DataFrame) -> DataFrame:
    """Return the missing hours between each city's first and last ``hour_no``, with ``readings`` set to 0."""
    keys = ["city", "week_no"]
    first_hour = F.col("first")
    last_hour = F.col("last")
    hour_of_week = F.pmod("hour_no", F.lit(_HOURS_PER_WEEK)).cast("short")
    weekly_coverage = hourly_readings.groupBy(
        "city", _epoch_week(F.col("hour_no")).alias("week_no")
    ).agg(F.count("*").alias("hours"), F.collect_list(hour_of_week).alias("measured"))
    hour_ranges = hourly_readings.groupBy("city").agg(
        F.min("hour_no").alias("first"), F.max("hour_no").alias("last")
    )
    week_spine = explode_range(
        hour_ranges, "week_no", _epoch_week(first_hour), _epoch_week(last_hour)
    )
    incomplete_weeks = fill_missing_groups(
        weekly_coverage, week_spine, keys, ["hours"]
    ).filter(F.col("hours") < _HOURS_PER_WEEK)
    missing_hours = F.array_except(
        F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)),
        F.coalesce("measured", F.array()),
    )
    # An empty week is a few bytes but explodes to many rows; size-based partitioning would put a long gap in one task.
    return (
        materialize(
            incomplete_weeks.repartition(
                get_task_count(hourly_readings.sparkSession), *keys
            )
        )
        .withColumn("hour_of_week", F.explode(missing_hours))
        .withColumn(
            "hour_no", F.col("week_no") * _HOURS_PER_WEEK + F.col("hour_of_week")
        )
        .filter(F.col("hour_no").between(first_hour, last_hour))
        .select("city", "hour_no", F.lit(0).alias("readings"))
    )


def _epoch_week(hour_no: Column) -> Column:
    """Convert an epoch hour to the number of whole weeks since the Unix epoch."""
    return F.floor(hour_no / _HOURS_PER_WEEK)


def _deduplicate_with_counts(parsed: DataFrame) -> DataFrame:
    """Deduplicate by city and timestamp, keeping the lowest reading and storing the group size in ``copies``.

    Rows with a null timestamp or temperature are grouped separately, so every row is accounted for.
    The timestamp is the first grouping key because sorting on a number is much cheaper than on a string.
    """
    return (
        parsed.groupBy("timestamp", "city", F.col("temperature_2m").isNull())
        .agg(F.min(F.struct(*MEASURES)).alias("lowest"), F.count("*").alias("copies"))
        .select("city", "timestamp", "lowest.*", "copies")
    )
