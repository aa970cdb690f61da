"""Live weather feed: publish readings as JSON messages, then consume, store and score them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.json_objects import number_value, parse_object, text_value
from tablework.functions.numbers import finite_or_null
from tablework.functions.times import (
    parse_offset_timestamp,
    parse_utc_timestamp,
    utc_parts,
    format_utc_timestamp,
)
from tablework.models.boosting import BoostedTrees
from tablework.operators.ordering import first_per_key, sort_order
from tablework.operators.reshaping import evaluate_once
from tablework.plans.weather.rain_models import load_model
from tablework.sources.keyed_table import KeyedTable
from tablework.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    for_each_batch,
    run_stream,
)
from tablework.streaming.topics import Topic

LIVE_MEASURES = ("temperature", "humidity", "pressure")
READING_KEY = ("timestamp", "city")

# Maps each message measure to its source column in the archive.
_ARCHIVE_COLUMNS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "pressure": "surface_pressure",
}
# Highest offset first. Messages in the same folder topic batch share an offset, so measure values break ties.
_LATEST_FIRST = {"msg_offset": False, **dict.fromkeys(LIVE_MEASURES, True)}
_READING_SCHEMA = "city string, timestamp timestamp, temperature double, humidity double, pressure double"
_TABLE_SCHEMAS = {
    "weather_realtime": f"{_READING_SCHEMA}, msg_offset bigint",
    "rain_predictions": (
        f"{_READING_SCHEMA}, month int, day int, hour int, temp_change double, temp_3h_avg double, "
        "rain_3h_sum double, predicted_rain double, msg_offset bigint"
    ),
}


def encode_messages(archive: DataFrame) -> DataFrame:
    """Encode each archive row with a valid date as a message: the city as ``key`` and a JSON object as ``value``."""
    payload = F.struct(
        F.replace(format_utc_timestamp("instant"), F.lit(" "), F.lit("T")).alias(
            "timestamp"
        ),
        *[
            finite_or_null(column).alias(measure)
            for measure, column in _ARCHIVE_COLUMNS.items()
        ],
    )
    return (
        evaluate_once(archive, "instant", parse_offset_timestamp("date_text"))
        .filter(F.col("instant").isNotNull())
        .select(
            F.col("city").alias("key"),
            F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
        )
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse topic messages into readings, keeping the raw ``payload``.

    Messages with a null city, a malformed payload or an invalid timestamp are dropped. A non-numeric
    measure becomes null without affecting the others.
    """
    parsed = evaluate_once(
        messages, "fields", parse_object("value", ["timestamp", *LIVE_MEASURES])
    )
    return (
        evaluate_once(
            parsed,
            "timestamp",
            parse_utc_timestamp(text_value(F.col("fields.timestamp"))),
        )
        .select(
            F.col("key").alias("city"),
            F.col("value").alias("payload"),
            "timestamp",
            *[
                number_value(F.col("fields")[name]).alias(name)
                for name in LIVE_MEASURES
            ],
            F.col("offset").alias("msg_offset"),
        )
        .dropna(subset=list(READING_KEY))
    )


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Return the latest reading per city and timestamp; the batch equivalent of :func:`store_readings`."""
    return first_per_key(
        decode_messages(messages).drop("payload"),
        READING_KEY,
        sort_order(_LATEST_FIRST),
    )


def score_readings(readings: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the model's features and ``predicted_rain``, which is null when the temperature is null.

    Each message is scored independently, so its trailing features assume no prior readings and no rain.
    """
    temperature = F.col("temperature")
    features = {
        **utc_parts("timestamp"),
        "temperature_2m": temperature,
        "temp_change": F.lit(0.0),
        "temp_3h_avg": temperature,
        "rain_3h_sum": F.lit(0.0),
    }
    prediction = F.when(temperature.isNotNull(), model.prediction())
    return readings.withColumns(features).withColumn("predicted_rain", prediction)


def open_live_table(
    spark: SparkSession, serving_path: str, table_name: str
) -> KeyedTable:
    """Open ``weather_realtime`` or ``rain_predictions``. Both keep the row with the highest offset per key."""
    return KeyedTable(
        spark,
        f"{serving_path}/{table_name}",
        _TABLE_SCHEMAS[table_name],
        READING_KEY,
        _LATEST_FIRST,
    )


def publish_readings(
    extracts: DataFrame,
    topic: Topic,
    progress_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> None:
    """Publish a stream of archive rows to a topic. After a restart only unpublished rows are sent."""
    run_stream(topic.writer(encode_messages(extracts)), progress_path, interval_seconds)


def store_readings(
    messages: DataFrame,
    serving_path: str,
    progress_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Upsert a stream of messages into ``weather_realtime``."""
    realtime = open_live_table(messages.sparkSession, serving_path, "weather_realtime")
    for_each_batch(
        decode_messages(messages).drop("payload"),
        realtime.upsert,
        progress_path,
        interval_seconds,
    )
    return realtime.read()


def store_and_score_readings(
    messages: DataFrame,
    model_path: str,
    serving_path: str,
    progress_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Upsert a stream of messages into ``weather_realtime`` and their predictions into ``rain_predictions``.

    If the stream stops between the two writes, the batch is replayed; this is safe as the first write is idempotent.
    """
    spark = messages.sparkSession
    model = load_model(spark, model_path)
    realtime = open_live_table(spark, serving_path, "weather_realtime")
    predictions = open_live_table(spark, serving_path, "rain_predictions")

    def upsert_batch(readings: DataFrame) -> None:
        realtime.upsert(readings)
        predictions.upsert(score_readings(readings, model))

    for_each_batch(
        decode_messages(messages).drop("payload"),
        upsert_batch,
        progress_path,
        interval_seconds,
    )
    return predictions.read().drop("msg_offset")
