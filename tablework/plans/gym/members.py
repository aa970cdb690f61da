"""Column definitions and preprocessing for the gym members table."""

import logging
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tablework.functions.numbers import sum_or_zero
from tablework.operators.encoding import CATEGORY_SCHEMA, LabelEncoder
from tablework.operators.preparation import Imputer, OutlierCapper
from tablework.session import run_concurrently
from tablework.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)

ATTRIBUTES = (
    "age",
    "gender",
    "weight_kg",
    "height_m",
    "max_bpm",
    "avg_bpm",
    "resting_bpm",
    "session_duration_hours",
    "calories_burned",
    "workout_type",
    "fat_percentage",
    "water_intake_liters",
    "workout_frequency",
    "experience_level",
    "bmi",
)
CATEGORICAL = ("gender", "workout_type")
NUMERIC = tuple(name for name in ATTRIBUTES if name not in CATEGORICAL)

HISTOGRAM_BINS = 30
SEED = 42


@dataclass(frozen=True)
class Preprocessor:
    """Impute missing values, then cap outliers and label-encode categorical columns."""

    filling: Imputer
    capping: OutlierCapper
    codes: LabelEncoder

    @classmethod
    def fit(cls, members: DataFrame) -> Self:
        def fit_imputer_and_capper() -> tuple[Imputer, OutlierCapper]:
            imputer = Imputer.fit(members, NUMERIC, CATEGORICAL)
            return imputer, OutlierCapper.fit(imputer.apply(members), NUMERIC)

        cleaning_steps, encoder = run_concurrently(
            members.sparkSession,
            fit_imputer_and_capper,
            lambda: LabelEncoder.fit(members, CATEGORICAL),
        )
        return cls(*cleaning_steps, encoder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        params = HadoopPath(spark, f"{folder}/preparation.json").read_json()
        categories = spark.read.schema(CATEGORY_SCHEMA).parquet(f"{folder}/categories")
        return cls(
            Imputer(**params["filling"]),
            OutlierCapper(**params["capping"]),
            LabelEncoder.of(categories, CATEGORICAL),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        params = {"filling": asdict(self.filling), "capping": asdict(self.capping)}
        HadoopPath(spark, f"{folder}/preparation.json").write_json(params)
        self.codes.table.write.parquet(f"{folder}/categories")

    def apply(self, members: DataFrame) -> DataFrame:
        return self.codes.apply(self.capping.apply(self.filling.apply(members)))


def preprocess(members: DataFrame) -> DataFrame:
    """Fit and apply the preprocessor, logging the number of imputed and capped values."""
    preprocessor = Preprocessor.fit(members)
    imputed_df = preprocessor.filling.apply(
        members.withColumn("gaps", preprocessor.filling.changes())
    )
    change_counts = imputed_df.agg(
        sum_or_zero("gaps"), sum_or_zero(preprocessor.capping.changes())
    ).first()
    log.info("Filled %d missing values and capped %d outliers.", *change_counts)
    return preprocessor.apply(members)
