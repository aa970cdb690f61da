"""Feature engineering and price regression models for house listings."""

import logging

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.models.boosting import BoostedTrees, BoostingParams
from tablework.models.knn import labelled_points, mean_label, with_neighbours
from tablework.models.trees import TreeModel
from tablework.operators.encoding import one_hot_indicators
from tablework.operators.metrics import regression_metrics
from tablework.operators.preparation import Standardiser
from tablework.operators.sampling import is_test, is_train, split_by_id
from tablework.session import materialize

log = logging.getLogger(__name__)

NUMERIC = ("area", "bedrooms", "bathrooms", "stories", "parking")
CATEGORICAL = (
    "mainroad",
    "guestroom",
    "basement",
    "hotwaterheating",
    "airconditioning",
    "prefarea",
    "furnishingstatus",
)
FURNISHING_ORDER = ("unfurnished", "semi-furnished", "furnished")

SEED = 42
_SPLIT_CANDIDATES = 128


def build_feature_vectors(listings: DataFrame) -> DataFrame:
    """Drop incomplete listings and assemble numeric and one-hot encoded columns into a ``features`` array.

    Feature names are stored in the column metadata; see :func:`get_feature_names`.
    """
    complete_listings = listings.dropna(subset=["price", *NUMERIC, *CATEGORICAL])
    features = {
        name: F.col(name).cast("double") for name in NUMERIC
    } | one_hot_indicators(complete_listings, CATEGORICAL)
    log.info("The feature positions are %s.", list(features))
    vector = F.array(*features.values()).alias(
        "features", metadata={"names": list(features)}
    )
    return complete_listings.select("listing_id", "price", vector)


def get_feature_names(vectors: DataFrame) -> list[str]:
    """Return the feature names from the ``features`` column metadata, in array order."""
    return vectors.schema["features"].metadata["names"]


def predict_by_tree(listings: DataFrame, depth: int = 5) -> DataFrame:
    """Predict train and test listing prices with a decision tree regressor."""
    features_df, feature_cols = _build_feature_columns(listings)
    tree = DecisionTreeRegressor(
        labelCol="price", maxDepth=depth, maxBins=_SPLIT_CANDIDATES, seed=SEED
    )
    return _report_predictions(
        TreeModel.fit(tree, features_df.filter(is_train()), feature_cols).transform(
            features_df
        ),
        len(feature_cols),
    )


def predict_by_boosting(
    listings: DataFrame, trees: int = 100, depth: int = 3
) -> DataFrame:
    """Predict train and test listing prices with gradient-boosted trees."""
    features_df, feature_cols = _build_feature_columns(listings)
    params = BoostingParams(trees=trees, depth=depth, learning_rate=0.1, seed=SEED)
    model = BoostedTrees.fit(
        features_df.filter(is_train()), feature_cols, "price", ["listing_id"], params
    )
    return _report_predictions(
        features_df.withColumn("prediction", model.prediction()), len(feature_cols)
    )


def predict_by_neighbours(listings: DataFrame, k: int = 5) -> DataFrame:
    """Predict each test listing's price as the mean price of its ``k`` nearest neighbours in the training set."""
    features_df, feature_cols = _build_feature_columns(listings)
    scaled_df = Standardiser.fit(features_df.filter(is_train()), feature_cols).apply(
        features_df
    )
    train_points = labelled_points(
        scaled_df.filter(is_train()), "listing_id", feature_cols, "price"
    )
    neighbours = with_neighbours(
        scaled_df.filter(is_test()), feature_cols, train_points, k
    )
    return _report_predictions(
        neighbours.withColumn("prediction", mean_label(k)), len(feature_cols)
    ).drop("split")


def _build_feature_columns(listings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Expand the features into columns, named by index because category values can contain arbitrary text."""
    vectors = build_feature_vectors(listings)
    columns = {
        f"x{index}": F.col("features")[index]
        for index in range(len(get_feature_names(vectors)))
    }
    return vectors.withColumns({"split": split_by_id("listing_id"), **columns}).drop(
        "features"
    ), list(columns)


def _report_predictions(scored_df: DataFrame, feature_count: int) -> DataFrame:
    predictions = materialize(
        scored_df.select("listing_id", "split", "price", "prediction")
    )
    metrics = regression_metrics(
        predictions.filter(is_test()), "price", feature_count
    ).first()
    log.info(
        "On %d test listings the MSE is %s and R² is %s.",
        metrics.row_count,
        metrics.mse,
        metrics.r2,
    )
    return predictions
