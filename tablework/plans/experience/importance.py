"""Feature importance rankings for predicting a member's experience level."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null
from tablework.models.trees import TreeModel
from tablework.operators.encoding import encode_labels
from tablework.operators.histograms import fit_equal_width_bins
from tablework.operators.profiling import mutual_information
from tablework.operators.sampling import split_by_id
from tablework.plans.experience.levels import LABEL
from tablework.plans.gym.members import (
    ATTRIBUTES,
    CATEGORICAL,
    HISTOGRAM_BINS,
    NUMERIC,
    SEED,
)
from tablework.sources.csv_files import publish_report
from tablework.sources.tables import create_local_dataframe

CANDIDATE_FEATURES = tuple(name for name in ATTRIBUTES if name != LABEL)


def rank_by_forest(
    members: DataFrame, csv_path: str, trees: int = 100, depth: int = 8
) -> DataFrame:
    """Rank features by normalized random forest Gini importance and publish the ranking as CSV."""
    numeric_features = {name: finite_or_null(name) for name in NUMERIC if name != LABEL}
    complete_df = members.withColumns(
        {**numeric_features, LABEL: F.col(LABEL).cast("string")}
    ).dropna()
    train_df = encode_labels(complete_df, [*CATEGORICAL, LABEL]).filter(
        split_by_id("member_id") == "train"
    )
    forest = RandomForestClassifier(
        labelCol=LABEL, numTrees=trees, maxDepth=depth, seed=SEED
    )
    importances = TreeModel.fit(
        forest, train_df, CANDIDATE_FEATURES, trees
    ).importances()
    scores = create_local_dataframe(
        members.sparkSession, importances.items(), "feature string, importance double"
    )
    return _publish_ranking(scores, F.col("importance"), csv_path)


def rank_by_mutual_information(members: DataFrame, csv_path: str) -> DataFrame:
    """Bin numeric features, rank all features by mutual information with the label, and publish as CSV."""
    bins = fit_equal_width_bins(members, NUMERIC, HISTOGRAM_BINS)
    discrete_features = {
        name: bins[name].number_of(name) if name in bins else F.col(name)
        for name in CANDIDATE_FEATURES
    }
    scores = mutual_information(members, discrete_features, LABEL).withColumnRenamed(
        "row_count", "member_count"
    )
    return _publish_ranking(scores, F.round("mutual_information", 9), csv_path)


def _publish_ranking(
    feature_scores: DataFrame, score: Column, csv_path: str
) -> DataFrame:
    sorted_rows = feature_scores.orderBy(score.desc(), "feature").take(
        len(CANDIDATE_FEATURES)
    )
    ranked_rows = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    ranking = create_local_dataframe(
        feature_scores.sparkSession,
        ranked_rows,
        f"{feature_scores.schema.toDDL()}, place int",
    )
    return publish_report(ranking, csv_path, "place")
