"""Spark ML decision trees and random forests, fitted on named feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tablework.operators.blocks import training_partitions
from tablework.session import cached


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree or forest together with its feature assembler."""

    assembler: VectorAssembler
    model: Model

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        features: Sequence[str],
        num_trees: int = 1,
    ) -> Self:
        """Fit ``estimator`` on its label column. ``num_trees`` is its tree count, used to size the partitions."""
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        label_col = estimator.getLabelCol()
        # Row sampling depends on row order, so sort to make the model reproducible for a given seed.
        sorted_df = training_partitions(train_df, num_trees).sortWithinPartitions(
            *features, label_col
        )
        with cached(
            assembler.transform(sorted_df).select("features", label_col)
        ) as assembled_df:
            return cls(assembler, estimator.fit(assembled_df))

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances, or uniform ones if no tree splits."""
        scores = self.model.featureImportances.toArray().tolist()
        return dict(
            zip(
                self.assembler.getInputCols(),
                scores if any(scores) else [1 / len(scores)] * len(scores),
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return self.model.transform(self.assembler.transform(df)).select(
            *df.columns, "prediction"
        )
