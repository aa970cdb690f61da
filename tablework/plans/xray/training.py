"""Training and inference for the multi-label network, using images from the pixel store."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.resampling import bilinear
from tablework.models.network import ExampleBatch, Network, TrainingConfig, train_epoch
from tablework.operators.blocks import Blocks, cached_blocks, training_partitions
from tablework.operators.images import resize_pictures
from tablework.operators.sampling import is_train
from tablework.plans.xray.augmentation import (
    AugmentationParams,
    augment,
    split_batches,
    normalize_images,
    stack_images,
)
from tablework.plans.xray.evaluation import (
    THRESHOLD,
    evaluate_findings,
    compute_mean_log_loss,
)
from tablework.plans.xray.manifest import FINDINGS
from tablework.plans.xray.pixel_store import read_pixel_store
from tablework.session import cached, run_concurrently, materialize_as_table
from tablework.sources.filesystem import HadoopPath
from tablework.sources.tables import create_local_dataframe
from tablework.sources.versions import (
    get_latest_version,
    publish_version,
    require_version,
)

log = logging.getLogger(__name__)

INPUT_SIZE = 224
SEED = 42
# The plateau scheduler halves the learning rate after this many epochs without a better validation score.
_PLATEAU_EPOCHS = 3
# Processing this many pixels takes about as long as one row in a typical model fit.
_PIXELS_PER_ROW = 24
_BLOCK_BYTES = 8 * 2**20


class EpochMetrics(NamedTuple):
    epoch: int
    learning_rate: float
    train_loss: float
    val_loss: float
    val_auc: float


class TrainingData(NamedTuple):
    """Cached training images, their per-finding prevalences, and validation images. Images are resized to ``size``."""

    train: Blocks
    prevalences: np.ndarray
    validation: DataFrame
    size: int


def examples(
    manifest: DataFrame, pixel_store_path: str, size: int, seed: int = SEED
) -> DataFrame:
    """Return manifest rows with a decodable image, adding ``pixels`` resized to ``size`` and a ``key`` for random sampling."""
    pixels_df = read_pixel_store(manifest.sparkSession, pixel_store_path).select(
        "image_no", "width", "height", "pixels"
    )
    labels_df = manifest.select("image_no", "image_index", "split", "label_flags")
    resized_df = resize_pictures(
        pixels_df.dropna().join(labels_df, "image_no"), size, bilinear
    )
    return resized_df.select(
        *labels_df.columns,
        "pixels",
        F.xxhash64(F.lit(seed), "image_index").alias("key"),
    )


def build_epoch_input(
    manifest: DataFrame,
    pixel_store_path: str,
    epoch: int = 1,
    size: int = INPUT_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return the training images for an epoch after flipping, rotation, intensity jitter and normalization."""
    return augment(
        examples(manifest.filter(is_train()), pixel_store_path, size, seed), epoch
    )


@contextmanager
def prepare_training_data(
    manifest: DataFrame, pixel_store_path: str, size: int
) -> Iterator[TrainingData]:
    """Prepare the manifest's training and validation splits. Each must contain at least one decodable image."""
    pixels_df = read_pixel_store(manifest.sparkSession, pixel_store_path)
    if oversized_count := pixels_df.filter(
        F.greatest("width", "height") > size
    ).count():
        log.warning(
            "%d pictures are larger than the network's input of %d by %d and are shrunk.",
            oversized_count,
            size,
            size,
        )
    examples_df = materialize_as_table(
        examples(manifest.filter("split <> 'test'"), pixel_store_path, size), "examples"
    )
    train_df = examples_df.filter(is_train())
    validation_df = examples_df.filter("split = 'val'")
    if validation_df.isEmpty():
        raise ValueError(
            "No picture is held out for validation; the manifest needs more patients."
        )

    partitioned_df = training_partitions(train_df, math.ceil(size**2 / _PIXELS_PER_ROW))
    with cached_blocks(partitioned_df, _to_examples, _BLOCK_BYTES) as blocks:
        row_count, *positive_counts = blocks.sum(_count_labels)
        yield TrainingData(
            blocks,
            (np.array(positive_counts) + 0.5) / (row_count + 1),
            validation_df,
            size,
        )


def fit(
    data: TrainingData,
    run_path: str,
    settings: TrainingConfig,
    epochs: int,
    patience: int,
) -> list[EpochMetrics]:
    """Train for up to ``epochs`` epochs, stopping early after ``patience`` epochs without improvement.

    Every epoch is checkpointed under ``run_path/epochs``, and the best one also under ``run_path/best``. An
    interrupted run resumes from its last checkpoint and produces the same result as an uninterrupted run.
    """
    spark = data.validation.sparkSession
    network = Network.untrained(3 * data.size**2, data.prevalences, settings, SEED)
    history = []
    if folder := get_latest_version(spark, f"{run_path}/epochs"):
        saved_run = HadoopPath(spark, f"{folder}/run.json").read_json()
        if (TrainingConfig(**saved_run["settings"]), saved_run["size"]) != (
            settings,
            data.size,
        ):
            raise ValueError(
                f"The run at {run_path} was started with {saved_run['settings']} at size {saved_run['size']}."
            )
        network = load_network(spark, f"{run_path}/epochs")
        history = [EpochMetrics(*epoch) for epoch in saved_run["history"]]

    while len(history) < epochs and _epochs_since_best(history) < patience:
        epoch, learning_rate = len(history) + 1, _get_next_learning_rate(
            settings, history, epochs
        )
        network, train_loss = train_epoch(
            data.train,
            partial(_augment_inputs, epoch),
            network,
            settings,
            learning_rate,
            epoch,
        )
        history.append(
            EpochMetrics(
                epoch, learning_rate, train_loss, *_validate(data.validation, network)
            )
        )
        log.info("%s", history[-1])
        run = {"settings": asdict(settings), "size": data.size, "history": history}
        if _epochs_since_best(history) == 0:
            save_network(spark, f"{run_path}/best", network, run)
        save_network(spark, f"{run_path}/epochs", network, run)
    return history


def train_network(
    manifest: DataFrame,
    pixel_store_path: str,
    run_path: str,
    epochs: int = 10,
    patience: int = 3,
    size: int = INPUT_SIZE,
    learning_rate: float = TrainingConfig.learning_rate,
    batches: int = TrainingConfig.batches,
) -> DataFrame:
    """Start or resume training and return per-epoch metrics. The best weights are saved in ``run_path/best``.

    The best epoch's row includes ``test_auc``, the mean ROC AUC of those weights on the test set.
    """
    spark = manifest.sparkSession
    with prepare_training_data(manifest, pixel_store_path, size) as data:
        history = fit(
            data,
            run_path,
            TrainingConfig(learning_rate=learning_rate, batches=batches),
            epochs,
            patience,
        )
    test_df = examples(manifest.filter("split = 'test'"), pixel_store_path, size)
    best_epoch, (_, test_auc) = get_best_epoch(history), _validate(
        test_df, load_network(spark, f"{run_path}/best")
    )
    rows = [
        (*epoch, epoch is best_epoch, test_auc if epoch is best_epoch else None)
        for epoch in history
    ]
    metrics_ddl = ", ".join(f"{name} double" for name in EpochMetrics._fields[1:])
    return create_local_dataframe(
        spark, rows, f"epoch int, {metrics_ddl}, is_best boolean, test_auc double"
    )


def run_inference(
    spark: SparkSession,
    pixel_store_path: str,
    run_path: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the best saved network's ``scores`` for every stored image and the ``findings`` that meet the threshold.

    Both are null for an image that could not be decoded; ``status`` gives the reason.
    """
    network = load_network(spark, f"{run_path}/best")
    pixels_df = read_pixel_store(spark, pixel_store_path)
    resized_df = resize_pictures(
        pixels_df.filter("failure is null"), math.isqrt(network.sizes[0] // 3), bilinear
    )
    predictions = _with_scores(resized_df, network).unionByName(
        pixels_df.filter("failure is not null"), allowMissingColumns=True
    )
    findings = F.zip_with(
        "scores",
        F.lit(list(FINDINGS)),
        lambda score, finding: F.when(score >= threshold, finding),
    )
    status = F.coalesce("failure", F.lit("scored")).alias("status")
    return predictions.select(
        "file_name",
        "file_path",
        status,
        "scores",
        F.array_compact(findings).alias("findings"),
    )


def get_best_epoch(history: list[EpochMetrics]) -> EpochMetrics:
    """Return the epoch with the highest validation ROC AUC, breaking ties by lowest validation loss."""
    return max(history, key=lambda epoch: (epoch.val_auc, -epoch.val_loss))


def save_network(spark: SparkSession, root: str, network: Network, run: dict) -> None:
    with publish_version(spark, root) as folder:
        HadoopPath(spark, f"{folder}/network.npz").write_bytes(network.to_bytes())
        HadoopPath(spark, f"{folder}/run.json").write_json(run)


def load_network(spark: SparkSession, root: str) -> Network:
    folder = require_version(spark, root, "trained network")
    return Network.from_bytes(HadoopPath(spark, f"{folder}/network.npz").read_bytes())


def _to_examples(rows: pa.Table) -> list[ExampleBatch]:
    """Split rows into grayscale and color batches, keeping only one channel for grayscale images."""
    labels = (
        rows["label_flags"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
        .astype(np.uint8)
    )
    keys = rows["key"].to_numpy()
    images = stack_images(rows["pixels"])
    red, green, blue = np.moveaxis(images, -1, 0)
    is_grayscale = ((red == green) & (red == blue)).all(axis=(1, 2))
    groups = (is_grayscale, images[..., :1]), (~is_grayscale, images)
    return [
        ExampleBatch(keys[mask], pixels[mask], labels[mask])
        for mask, pixels in groups
        if mask.any()
    ]


def _count_labels(block: list[ExampleBatch]) -> np.ndarray:
    return sum(np.append(len(batch.keys), batch.labels.sum(axis=0)) for batch in block)


def _augment_inputs(epoch: int, rows: ExampleBatch) -> np.ndarray:
    return normalize_images(
        AugmentationParams.draw(rows.keys, epoch).apply(rows.inputs)
    )


def _with_scores(images: DataFrame, network: Network) -> DataFrame:
    """Replace ``pixels`` with the network's ``scores``."""
    predict = network.predictor()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = predict(normalize_images(stack_images(batch["pixels"])))
            yield batch.drop_columns("pixels").append_column(
                "scores", pa.array(list(scores))
            )

    return images.mapInArrow(
        score_batches, f"{images.drop('pixels').schema.toDDL()}, scores array<double>"
    )


def _validate(images: DataFrame, network: Network) -> list[float]:
    """Compute the mean log loss and the exact mean ROC AUC."""
    with cached(
        _with_scores(images.select("label_flags", "pixels"), network)
    ) as predictions:
        return run_concurrently(
            images.sparkSession,
            lambda: compute_mean_log_loss(predictions),
            lambda: evaluate_findings(predictions).first().mean_auc,
        )


def _epochs_since_best(history: list[EpochMetrics]) -> int:
    return len(history) - get_best_epoch(history).epoch if history else 0


def _get_next_learning_rate(
    settings: TrainingConfig, history: list[EpochMetrics], epochs: int
) -> float:
    """Derive the next epoch's learning rate from the history, so a resumed run needs no scheduler state."""
    if settings.scheduler == "cosine":
        return (
            settings.learning_rate * (1 + math.cos(math.pi * len(history) / epochs)) / 2
        )
    if settings.scheduler == "plateau" and history:
        stalled_epochs = _epochs_since_best(history)
        return history[-1].learning_rate / (
            2 if stalled_epochs and stalled_epochs % _PLATEAU_EPOCHS == 0 else 1
        )
    return settings.learning_rate
