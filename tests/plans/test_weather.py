import json
import math
import shutil
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tablework.operators.metrics import ranking_metrics, regression_metrics
from tablework.plans.weather import ingest, live, queries, rain_models, sql
from tablework.plans.weather.rain_bands import classify_rain_band
from tablework.plans.weather.system import run_weather_pipeline
from tablework.plans.weather.trend_stream import run_monthly_trends_stream
from tablework.sources.csv_files import read_untyped_csv, write_csv
from tablework.sources.versions import get_latest_version
from tablework.streaming.runner import AVAILABLE_NOW
from tablework.streaming.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import assert_matches_sql, collect_dicts, collect_tuples


def make_reading(
    time: str, temperature: float | None, rain: float | None = 0.0, city: str = "a"
) -> tuple:
    return city, f"2024-{time}:00:00+00:00", temperature, rain, rain, 50.0, None


def make_message(
    offset: int, minute: int, temperature, city: str | None = "a"
) -> tuple:
    return (
        city,
        json.dumps(
            {"timestamp": f"2025-06-01T10:{minute:02d}:00", "temperature": temperature}
        ),
        offset,
    )


def test_ingest_matches_sql(spark, tables, tmp_path):
    write_csv(queries.load_archive(spark, tables), str(tmp_path / "csv"))
    curated = ingest.ingest_archive(
        spark, str(tmp_path / "csv"), str(tmp_path / "curated")
    )
    assert_matches_sql(curated, sql.CURATED_READINGS, tables)


def test_ingest_handles_malformed_lines_and_reads_its_own_export(
    spark, tmp_path, reports
):
    # Synthetic extract with deliberately malformed lines.
    (tmp_path / "extract.csv").write_text(
        "city,date,temperature,rain,precipitation,humidity,pressure\n"
        "a,2024-02-01 00:00:00+01:00,1.005,,0.004,50,1000,extra\n"
        'a,"unclosed quote,3\n'
        "a,2024-02-01 01:00:00+00:00,warm,0,0\n"
        "a,2024-02-01 02:00:00+00:00,5,0,0\n"
        "a,2024-02-01 02:00:00+00:00,-999,0,0\n"
        "a,2024-02-01 03:00:00+00:00,39.999,NaN,0\n"
    )
    curated_path = str(tmp_path / "curated")
    export_path = str(tmp_path / "export")
    curated = ingest.ingest_archive(spark, str(tmp_path / "extract.csv"), curated_path)
    assert collect_tuples(
        curated.select("timestamp", "temperature_2m", "is_rain", "temp_prev_hour")
    ) == [
        (datetime(2024, 1, 31, 23), 1.01, 1, None),
        (datetime(2024, 2, 1, 3), 40.0, 0, 1.01),
    ]
    assert "Read 6 archive rows and kept 2." in reports.text
    assert (
        len(list(tmp_path.glob("curated/*/year=2024/month=[12]/*.snappy.parquet"))) == 2
    )

    assert ingest.export_hourly(curated, export_path).count() == 5
    ingest.ingest_archive(spark, get_latest_version(spark, export_path), curated_path)
    assert collect_tuples(
        ingest.read_curated(spark, curated_path).select("temperature_2m")
    ) == [(1.01,)]


@pytest.fixture
def timed_readings(frame):
    """Return a factory that builds readings from (city, epoch seconds, value) rows, setting every measure to value."""

    def make_readings(rows):
        df = frame(rows, "city string, seconds bigint, value double")
        measures = [F.col("value").alias(name) for name in ingest.MEASURES]
        return df.select(
            "city", F.timestamp_seconds("seconds").alias("timestamp"), *measures
        )

    return make_readings


def test_resample_hourly_handles_long_gaps_nulls_and_duplicates(timed_readings):
    rows = [
        ("a", -1, 2.0),
        ("a", -3600, 1.0),
        ("a", 600 * 3600, 3.0),
        ("a", 600 * 3600, 3.0),
        ("a", None, 9.0),
    ]
    rows += [
        ("b", 5, None),
        ("b", 6, 4.0),
        ("undated", None, 5.0),
        (None, 0, 6.0),
        (None, 7200, 7.0),
    ]
    rows += [
        ("steady", hour * 3600, 8.0)
        for hour in range(-168, 400)
        if hour not in (167, 168)
    ]
    observed_hours = {("a", -1): (2, 1.0), ("a", 600): (2, 3.0), ("b", 0): (2, None)}
    observed_hours |= {
        (city, seconds // 3600): (1, value)
        for city, seconds, value in rows
        if city == "steady"
    }
    expected = []
    for city, hours in {
        "a": range(-1, 601),
        "b": [0],
        "steady": range(-168, 400),
        None: range(3),
    }.items():
        for hour in hours:
            start, (count, value) = datetime(1970, 1, 1) + timedelta(
                hours=hour
            ), observed_hours.get((city, hour), (0, None))
            expected.append((city, start, f"{start}+00:00", count, value, value, value))
    assert collect_tuples(ingest.resample_hourly(timed_readings(rows))) == expected
    assert collect_tuples(ingest.resample_hourly(timed_readings([]))) == []


def test_hourly_export_is_read_without_shuffle_or_partition_skew(
    spark, timed_readings, tmp_path, plan_of
):
    hourly_df = ingest.export_hourly(
        timed_readings([("a", 0, 1.0), ("a", 19_999 * 3600, 2.0)]), str(tmp_path)
    )
    assert "Exchange" not in plan_of(hourly_df)
    partition_sizes = [
        count
        for _, count in collect_tuples(
            hourly_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes)
        == read_untyped_csv(
            spark, get_latest_version(spark, str(tmp_path)), infer=False
        ).count()
        == 20_000
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_publishing_resumes_from_checkpoint_without_resending_messages(
    spark, land, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    invalid_date_row = ("a", "yesterday", 1.0, 0.0, 0.0, 0.0, 0.0)
    for rows in (
        [make_reading("01-01 00", math.nan), invalid_date_row],
        [make_reading("01-01 01", -999.125)] * 2,
    ):
        live.publish_readings(
            land(rows, ingest.ARCHIVE_SCHEMA),
            topic,
            f"{tmp_path}/progress",
            AVAILABLE_NOW,
        )
    assert [
        json.loads(row["value"]) for row in collect_dicts(topic.read(spark), "offset")
    ] == [
        {
            "timestamp": "2024-01-01T00:00:00",
            "temperature": None,
            "humidity": 50.0,
            "pressure": None,
        },
        *[
            {
                "timestamp": "2024-01-01T01:00:00",
                "temperature": -999.125,
                "humidity": 50.0,
                "pressure": None,
            }
        ]
        * 2,
    ]
    assert (
        live.store_readings(
            topic.subscribe(spark), str(tmp_path), f"{tmp_path}/consumed", AVAILABLE_NOW
        ).count()
        == 2
    )


def test_published_messages_match_archive_readings(spark, tables):
    assert_matches_sql(
        queries.message_publish(spark, tables).drop("payload"),
        sql.PUBLISHED_READINGS,
        tables,
    )


def test_open_topic_selects_backend_from_uri():
    assert open_topic("kafka://one:9092,two:9092/weather") == KafkaTopic(
        "one:9092,two:9092", "weather"
    )
    assert open_topic("/topics/weather") == FolderTopic("/topics/weather")


def test_kafka_source_and_sink_use_expected_options_and_columns(frame):
    topic = KafkaTopic("broker:9092", "weather")
    mock_spark = Mock()
    mock_messages = Mock()
    kafka_df = frame(
        [(b"a", b"{}", 3, 7)], "key binary, value binary, partition int, offset long"
    )
    mock_spark.readStream.load.return_value = kafka_df
    assert collect_dicts(topic.subscribe(mock_spark)) == [
        {"key": "a", "value": "{}", "offset": 7}
    ]
    broker_options = {"kafka.bootstrap.servers": "broker:9092"}
    mock_spark.readStream.load.assert_called_once_with(
        format="kafka",
        subscribe="weather",
        startingOffsets="latest",
        failOnDataLoss=False,
        **broker_options,
    )

    topic.writer(mock_messages)
    mock_messages.select.assert_called_once_with("key", "value")
    mock_format = mock_messages.select.return_value.writeStream.format
    mock_format.assert_called_once_with("kafka")
    mock_format.return_value.options.assert_called_once_with(
        topic="weather", **broker_options, **{"kafka.acks": "all"}
    )


def test_multiline_ingest_preserves_newline_in_quoted_city(spark, frame, tmp_path):
    write_csv(
        frame([make_reading("01-01 00", 1.0, city="a\nb")], ingest.ARCHIVE_SCHEMA),
        f"{tmp_path}/in",
    )
    curated = ingest.ingest_archive(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", multiline=True
    )
    assert collect_tuples(curated.select("city")) == [("a\nb",)]


def test_rain_amount_model_meets_r2_threshold_on_test_split(spark, data_folder):
    scored = queries.rain_amount_model_training(spark, str(data_folder / "sf0.1"))
    test_metrics, train_metrics = collect_dicts(
        regression_metrics(scored, "rain", 4, ["split"]), "split"
    )
    assert train_metrics["row_count"] >= 20_000 and test_metrics["r2"] >= 0.45


def test_occurrence_model_detects_rain_and_reloaded_copy_matches(
    spark, tables, tmp_path
):
    curated = ingest.with_trailing_features(
        ingest.clean_readings(queries.load_archive(spark, tables))
    )
    scored = rain_models.train_occurrence_model(
        curated, str(tmp_path / "model"), trees=10
    )
    eval_df = scored.select(
        "split",
        (F.col("is_rain") == 1).alias("truth"),
        F.col("probability").alias("score"),
    )
    assert (
        ranking_metrics(eval_df, ["split"]).filter("split = 'test'").first().auc > 0.9
    )

    reloaded_model = rain_models.load_model(
        spark, str(shutil.copytree(tmp_path / "model/v0000001", tmp_path / "copy"))
    )
    assert collect_tuples(
        curated.select("city", "timestamp", reloaded_model.prediction())
    ) == collect_tuples(scored.select("city", "timestamp", "probability"))


def test_alert_bands_include_their_lower_bound(frame):
    amounts = frame(zip([-0.3, 0.099, 0.1, 2.5, 10.0]), "mm double")
    alerts = [
        alert
        for _, alert in collect_tuples(
            amounts.select("mm", classify_rain_band(F.col("mm")))
        )
    ]
    assert alerts == ["No Rain", "No Rain", "Light Rain", "Moderate Rain", "Heavy Rain"]
