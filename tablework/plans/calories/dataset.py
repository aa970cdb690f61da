"""The preprocessed dataset and train/test split used to train and compare all calorie models."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tablework.operators.preparation import Standardiser
from tablework.operators.sampling import is_train, split_by_id
from tablework.plans.gym.members import ATTRIBUTES, Preprocessor
from tablework.session import materialize
from tablework.sources.filesystem import HadoopPath

LABEL = "calories_burned"
FEATURES = tuple(name for name in ATTRIBUTES if name != LABEL)


@dataclass(frozen=True)
class CalorieData:
    """Preprocessed member records with a ``split`` column, plus the fitted preprocessor and scaler."""

    prepared: DataFrame
    preparation: Preprocessor
    scaling: Standardiser

    @classmethod
    def fit(cls, members_df: DataFrame) -> Self:
        """Preprocess and split the member records, fitting the scaler on the training set only."""
        preprocessor = Preprocessor.fit(members_df)
        preprocessed_df = materialize(_with_split(preprocessor.apply(members_df)))
        return cls(
            preprocessed_df,
            preprocessor,
            Standardiser.fit(preprocessed_df.filter(is_train()), FEATURES),
        )

    @classmethod
    def as_saved(cls, members_df: DataFrame, model_dir: str) -> Self:
        """Build a dataset from member records using the preprocessor and scaler saved with a model."""
        spark = members_df.sparkSession
        preprocessor = Preprocessor.load(spark, model_dir)
        scaler = Standardiser(
            HadoopPath(spark, f"{model_dir}/scaling.json").read_json()
        )
        return cls(_with_split(preprocessor.apply(members_df)), preprocessor, scaler)

    def save_steps(self, model_dir: str) -> None:
        spark = self.prepared.sparkSession
        self.preparation.save(spark, model_dir)
        HadoopPath(spark, f"{model_dir}/scaling.json").write_json(self.scaling.moments)

    def scaled(self) -> DataFrame:
        """Return the dataset with standardised features."""
        return self.scaling.apply(self.prepared)


def _with_split(df: DataFrame) -> DataFrame:
    return df.select(
        "member_id", split_by_id("member_id").alias("split"), LABEL, *FEATURES
    )
