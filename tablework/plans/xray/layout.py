"""Directory layout of the image dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import has_suffix
from tablework.sources.file_stores import FileStore

IMAGE_SUFFIXES = (".png", ".jpg", ".jpeg")

_SOURCE_IMAGE_PATTERN = r"^source/([^/]+)/images/([^/]+)\z"
_LIST_FILE_PATTERN = r"^source/[^/]+/(train_val|test)_list\.txt\z"


def filter_source_images(paths: DataFrame) -> DataFrame:
    """Keep image paths matching ``source/FOLDER/images/NAME`` and extract their ``folder`` and ``file_name``."""
    return paths.filter(
        F.col("file_path").rlike(_SOURCE_IMAGE_PATTERN)
        & has_suffix("file_path", IMAGE_SUFFIXES)
    ).select(
        "file_path",
        F.regexp_extract("file_path", _SOURCE_IMAGE_PATTERN, 1).alias("folder"),
        F.regexp_extract("file_path", _SOURCE_IMAGE_PATTERN, 2).alias("file_name"),
    )


def read_split_lists(store: FileStore) -> DataFrame:
    """Read distinct (``image_index``, ``list_name``) pairs from the ``train_val`` and ``test`` list files."""
    lines = store.lines(F.col("file_path").rlike(_LIST_FILE_PATTERN))
    list_name = F.regexp_extract("file_path", _LIST_FILE_PATTERN, 1).alias("list_name")
    return lines.select(F.col("line").alias("image_index"), list_name).distinct()
