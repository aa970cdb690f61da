"""Conversion of source images to fixed-size RGB."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.jpeg import encode_jpeg
from tablework.functions.png import MAX_PIXELS, encode_png
from tablework.operators.images import decode_images
from tablework.plans.xray.layout import filter_source_images
from tablework.session import materialize, materialize_as_table
from tablework.sources.file_stores import FileStore
from tablework.sources.filesystem import HadoopPath
from tablework.sources.named_files import ExecutorFolder, list_files

log = logging.getLogger(__name__)

_ENCODERS = {"png": encode_png, "jpg": encode_jpeg}


def resize_images(
    store: FileStore,
    output_root: str,
    size: int = 224,
    image_format: str = "png",
    keep_pixels: bool = False,
    most_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Resize each source image and write it to ``resized/FOLDER/images/NAME`` under ``output_root`` as png or jpg.

    Images whose destination already exists in the store or under ``output_root`` are skipped, so an interrupted
    run can be resumed. Returns one row per processed image, with pixels if ``keep_pixels`` is set and a ``status``
    of ``converted``, ``failed`` or ``too_large`` (a PNG exceeding ``most_pixels``).
    """
    if image_format not in _ENCODERS:
        raise ValueError(
            f"The format must be one of {list(_ENCODERS)}, not {image_format!r}."
        )
    paths = store.paths()
    spark = paths.sparkSession
    encode = _ENCODERS[image_format]
    uri = HadoopPath(spark, output_root).uri()

    def write_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ExecutorFolder(uri)
        for batch in batches:
            images = [
                None if raw is None else np.frombuffer(raw, np.uint8)
                for raw in batch["pixels"].to_pylist()
            ]
            for path, pixels in zip(batch["dest_path"].to_pylist(), images):
                if pixels is not None:
                    folder.write(path, [encode(pixels.reshape(size, size, 3))])
            output_pixels = pa.array(
                images if keep_pixels else [None] * len(images), pa.list_(pa.uint8())
            )
            yield batch.drop_columns("pixels").append_column(
                "pixels", output_pixels.cast(pa.list_(pa.int32()))
            )

    file_name = (
        F.regexp_replace("file_name", r"\.[^.]+\z", ".jpg")
        if image_format == "jpg"
        else F.col("file_name")
    )
    dest_path = F.concat_ws(
        "/", F.lit("resized"), "folder", F.lit("images"), file_name
    ).alias("dest_path")
    existing_paths = paths.union(
        list_files(spark, output_root, below="resized").select("file_path")
    ).toDF("dest_path")
    converted_paths = existing_paths.filter(F.col("dest_path").startswith("resized/"))
    pending = materialize(
        filter_source_images(paths)
        .select("file_path", dest_path)
        .join(converted_paths, "dest_path", "anti")
    )
    status = F.coalesce("failure", F.lit("converted")).alias("status")
    results = materialize_as_table(
        decode_images(store.with_bytes(pending), size, most_pixels)
        .select("file_path", "dest_path", status, "pixels")
        .mapInArrow(
            write_images,
            "file_path string, dest_path string, status string, pixels array<int>",
        ),
        "conversions",
    )
    counts = dict(results.groupBy("status").count().collect())
    log.info(
        "Converted %d images; %d failed.",
        counts.get("converted", 0),
        counts.get("failed", 0),
    )
    if "too_large" in counts:
        log.warning(
            "%d images have more than %d pixels and were not converted.",
            counts["too_large"],
            most_pixels,
        )
    return results if keep_pixels else results.drop("pixels")
