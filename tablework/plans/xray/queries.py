"""X-ray queries over a directory with the tables ``xray_entries``, ``xray_files`` and, for the network, ``xray_scans``."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.sampling import is_test
from tablework.plans.xray import evaluation, manifest, training
from tablework.plans.xray.conversion import resize_images
from tablework.plans.xray.evolution import run_evolutionary_search
from tablework.plans.xray.pixel_store import build_pixel_store
from tablework.session import run_concurrently, scratch_folder
from tablework.sources.file_stores import TableStore
from tablework.sources.tables import load_table

THUMBNAIL_SIZE = 12
# Matches the longest side of the scans, so the network input is not downsampled.
SCAN_SIZE = 32


def image_resize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resize the images that have no resized file yet and return their status and pixels."""
    return resize_images(
        _load_file_store(spark, tables_dir),
        scratch_folder(spark, "resized"),
        THUMBNAIL_SIZE,
        keep_pixels=True,
    )


def pixel_store_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode all images into the pixel store and return each image's number, dimensions and pixel sum."""
    return build_pixel_store(
        _load_file_store(spark, tables_dir), scratch_folder(spark, "pixel-store")
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every listed image with its label flags, image number and split."""
    return manifest.build_manifest(
        load_table(spark, tables_dir, "xray_entries"),
        _load_file_store(spark, tables_dir),
    )


def label_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute prevalence, ROC AUC and average precision for the precomputed scores on the test set."""
    return evaluation.evaluate_findings(_load_precomputed_scores(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the precomputed scores on the test set."""
    return evaluation.classification_report(_load_precomputed_scores(spark, tables_dir))


def train_augmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each training image's random augmentations for the first epoch and the resulting network input."""
    return training.build_epoch_input(
        *_prepare_dataset(spark, tables_dir), size=SCAN_SIZE
    )


def classifier_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the network and return the losses and validation AUC for each epoch."""
    return training.train_network(
        *_prepare_dataset(spark, tables_dir),
        scratch_folder(spark, "network"),
        size=SCAN_SIZE
    )


def hyperparameter_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an evolutionary hyperparameter search and return the experiment log."""
    return run_evolutionary_search(
        *_prepare_dataset(spark, tables_dir),
        scratch_folder(spark, "evolution"),
        size=SCAN_SIZE
    )


def batch_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the network, then return scores and predicted findings for every image in the pixel store."""
    return _train_and_predict(spark, *_prepare_dataset(spark, tables_dir))


def network_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the network and compute prevalence, ROC AUC and average precision on the test set."""
    manifest_df, pixel_store_path = _prepare_dataset(spark, tables_dir)
    predictions = _train_and_predict(
        spark, manifest_df, pixel_store_path
    ).withColumnRenamed("file_name", "image_index")
    return evaluation.evaluate_findings(
        manifest_df.filter(is_test()).join(predictions, "image_index")
    )


def _load_file_store(spark: SparkSession, tables_dir: str) -> TableStore:
    return TableStore(load_table(spark, tables_dir, "xray_files"))


def _load_precomputed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.get_test_entries(
        load_table(spark, tables_dir, "xray_entries"),
        _load_file_store(spark, tables_dir),
    )


def _prepare_dataset(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Build the manifest and pixel store for the scans. Return the manifest and the pixel store path."""
    entries = load_table(spark, tables_dir, "xray_entries")
    scans = TableStore(load_table(spark, tables_dir, "xray_scans"))
    pixel_store_path = scratch_folder(spark, "pixel-store")
    manifest_df, _ = run_concurrently(
        spark,
        lambda: manifest.build_manifest(entries, scans),
        lambda: build_pixel_store(scans, pixel_store_path),
    )
    return manifest_df, pixel_store_path


def _train_and_predict(
    spark: SparkSession, manifest_df: DataFrame, pixel_store_path: str
) -> DataFrame:
    run_path = scratch_folder(spark, "network")
    training.train_network(manifest_df, pixel_store_path, run_path, size=SCAN_SIZE)
    return training.run_inference(spark, pixel_store_path, run_path)
