"""Dataset manifest mapping each image to its split and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import contains_flags
from tablework.operators.sampling import sample_held_out_groups
from tablework.plans.xray.layout import read_split_lists
from tablework.plans.xray.pixel_store import assign_image_numbers
from tablework.session import run_concurrently, materialize
from tablework.sources.file_stores import FileStore

# Class names, in the order used by all label and score arrays.
FINDINGS = (
    "Atelectasis",
    "Cardiomegaly",
    "Consolidation",
    "Edema",
    "Effusion",
    "Emphysema",
    "Fibrosis",
    "Hernia",
    "Infiltration",
    "Mass",
    "Nodule",
    "Pleural_Thickening",
    "Pneumonia",
    "Pneumothorax",
)


def label_flags() -> Column:
    """Multi-hot encode ``finding_labels`` as an array with one 0/1 flag per finding."""
    return contains_flags("finding_labels", FINDINGS).alias("label_flags")


def build_manifest(
    entries: DataFrame, store: FileStore, validation_share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Build one row per entry and matching split list, with its label flags, pixel store image number and split.

    The validation set is sampled from ``train_val`` by patient to prevent leakage between training and validation.
    """
    listed_entries = materialize(
        entries.select("image_index", "patient_id", label_flags()).join(
            read_split_lists(store), "image_index"
        )
    )
    is_test = F.col("list_name") == "test"
    image_numbers, val_patients = run_concurrently(
        entries.sparkSession,
        lambda: assign_image_numbers(store).select(
            F.col("file_name").alias("image_index"), "image_no"
        ),
        lambda: sample_held_out_groups(
            listed_entries.filter(~is_test), "patient_id", validation_share, seed
        ),
    )
    split = F.when(is_test, "test").when(F.col("held_out"), "val").otherwise("train")
    return (
        listed_entries.join(image_numbers, "image_index", "left")
        .join(val_patients.withColumn("held_out", F.lit(True)), "patient_id", "left")
        .select(
            "image_index",
            "list_name",
            "patient_id",
            "label_flags",
            "image_no",
            split.alias("split"),
        )
    )


def get_test_entries(entries: DataFrame, store: FileStore) -> DataFrame:
    """Return the entries that appear in a test list, with their ``label_flags``."""
    test_images = read_split_lists(store).filter(F.col("list_name") == "test")
    return entries.join(test_images, "image_index", "semi").select("*", label_flags())
