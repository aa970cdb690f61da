"""Customer purchase totals and segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null, sum_or_zero
from tablework.operators.encoding import LabelEncoder
from tablework.plans.exploration.analyses import segment_table
from tablework.session import materialize

FEATURES = ("quantity", "total_price", "country_code")

_DISCRIMINANT_COLUMNS = ("ld1", "ld2", "ld3")


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Return each customer's total quantity and spend, plus the country and encoded label of their first order line.

    Lines with a null customer or country are dropped. The label encoder is fitted on the countries of all
    remaining lines, which are collected in the same aggregation so the input is scanned only once.
    """
    nulls_last_keys = [
        key
        for name in ("ordered_at", "order_id", "line_no")
        for key in (F.isnull(name), name)
    ]
    totals = materialize(
        lines.dropna(subset=["customer_id", "country"])
        .groupBy("customer_id")
        .agg(
            sum_or_zero(finite_or_null("quantity")).alias("quantity"),
            sum_or_zero(finite_or_null("total_price")).alias("total_price"),
            F.min(F.struct(*nulls_last_keys, "country")).country.alias("country"),
            F.collect_set("country").alias("countries"),
        )
    )
    encoder = LabelEncoder.fit(
        totals.select(F.explode("countries").alias("country_code")), ["country_code"]
    )
    return encoder.apply(
        totals.drop("countries").withColumn("country_code", F.col("country"))
    )


def segment_customers(lines: DataFrame, clusters: int = 5, seed: int = 42) -> DataFrame:
    """Cluster customers by their standardised totals and project them onto the clusters' discriminant axes.

    The coordinates are null unless there is an axis for each of the three features.
    """
    totals = compute_customer_totals(lines).select(
        F.struct("customer_id", *FEATURES).alias("customer"), *FEATURES
    )
    segments = segment_table(totals, clusters, seed, ignore=["customer"])
    if _DISCRIMINANT_COLUMNS[-1] not in segments.columns:
        segments = segments.withColumns(
            dict.fromkeys(_DISCRIMINANT_COLUMNS, F.lit(None).cast("double"))
        )
    return segments.select("customer.*", "cluster", *_DISCRIMINANT_COLUMNS)
