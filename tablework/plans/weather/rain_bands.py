"""Bucket hourly rainfall into alert bands."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import percentage, sum_or_zero
from tablework.operators.histograms import bucket_index
from tablework.operators.reshaping import stack_aggregates

# Maps each band to its inclusive lower bound in mm.
RAIN_BANDS = {
    "No Rain": 0.0,
    "Light Rain": 0.1,
    "Moderate Rain": 2.5,
    "Heavy Rain": 10.0,
}


def classify_rain_band(
    amount: Column, bands: Mapping[str, float] = RAIN_BANDS
) -> Column:
    """Return the band name for a rain amount. Predictions below the lowest bound are assigned to the lowest band."""
    return F.lit(list(bands))[
        F.coalesce(bucket_index(amount, list(bands.values())), F.lit(0))
    ]


def aggregate_by_band(
    readings: DataFrame, bands: Mapping[str, float] = RAIN_BANDS
) -> DataFrame:
    """Count readings and sum rainfall per city and band, including empty bands."""
    aggregates = {}
    for band_index, (band, lower_bound) in enumerate(bands.items()):
        band_rain = F.when(F.col("band_no") == band_index, F.col("rain"))
        aggregates[band] = {
            "lower_bound": F.lit(float(lower_bound)),
            "hours": F.count(band_rain),
            "total_rain_mm": sum_or_zero(band_rain),
            "percentage": percentage(F.count(band_rain), F.count("*")),
        }
    banded = readings.withColumn(
        "band_no", bucket_index(F.col("rain"), list(bands.values()))
    )
    return stack_aggregates(banded, ["city"], "band", aggregates)
