"""Decode image files into RGB pixels, detecting the format from the content rather than the file extension."""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablework.functions.jpeg import is_complete_jpeg
from tablework.functions.png import MAX_PIXELS, ImageTooLargeError, decode_png
from tablework.functions.resampling import Filter, lanczos, resize
from tablework.session import materialize_as_table, scratch_folder
from tablework.sources.filesystem import HadoopPath
from tablework.sources.named_files import ExecutorFolder

_IMAGE_SCHEMA = pa.schema(
    {
        "width": pa.int32(),
        "height": pa.int32(),
        "pixel_sum": pa.int64(),
        "pixels": pa.binary(),
        "failure": pa.string(),
    }
)
_FAILED = "failed"
_STAGING_PREFIX = "jpeg-"
_BATCH_BYTES = 2 * 2**20


def decode_images(
    files_df: DataFrame, size: int | None = None, most_pixels: int = MAX_PIXELS
) -> DataFrame:
    """Replace ``file_bytes`` with ``width``, ``height``, ``pixel_sum``, ``pixels`` and ``failure``, reading it once.

    Pixels are row-major RGB bytes, resized to ``size`` by ``size`` if given. When an image is not decoded, ``failure``
    is ``too_large`` for a PNG exceeding ``most_pixels``, or ``failed`` if the bytes are not a complete PNG or JPEG.
    Spark's image data source only decodes JPEGs from files, so distinct JPEGs are staged in a scratch directory.
    """
    spark = files_df.sparkSession
    staging_dir = HadoopPath(spark, scratch_folder(spark, "jpeg"))
    staging_uri = staging_dir.uri()
    to_record = partial(_to_image_record, size=size, weigh=lanczos)

    def decode_or_stage(content: bytes | None) -> dict:
        if content and is_complete_jpeg(content):
            file_name = _STAGING_PREFIX + hashlib.sha256(content).hexdigest()
            ExecutorFolder(staging_uri).write(file_name, [content])
            return {"failure": file_name}
        try:
            return to_record(decode_png(content or b"", most_pixels))
        except ImageTooLargeError:
            return {"failure": "too_large"}

    def to_rgb(image: dict) -> dict:
        raw_pixels = np.frombuffer(image["data"], np.uint8).reshape(
            image["height"], image["width"], -1
        )
        return to_record(
            raw_pixels[..., [2, 1, 0] if image["nChannels"] >= 3 else [0, 0, 0]]
        )

    decoded_df = materialize_as_table(
        _with_image_columns(files_df, "file_bytes", decode_or_stage), "pictures"
    )
    if not staging_dir.exists():
        return decoded_df
    raw_df = spark.read.format("image").option("dropInvalid", True).load(staging_uri)
    jpeg_df = _with_image_columns(
        raw_df.withColumn("staged", F.substring_index("image.origin", "/", -1)),
        "image",
        to_rgb,
    )
    is_staged = F.coalesce(F.col("failure").startswith(_STAGING_PREFIX), F.lit(False))
    staged_df = (
        decoded_df.where(is_staged)
        .withColumnRenamed("failure", "staged")
        .drop(*_IMAGE_SCHEMA.names)
    )
    joined_df = staged_df.join(jpeg_df.hint("merge"), "staged", "left").drop("staged")
    return decoded_df.where(~is_staged).unionByName(
        joined_df.withColumn("failure", F.when(F.isnull("width"), _FAILED))
    )


def resize_pictures(
    images_df: DataFrame, size: int, weigh: Filter = lanczos
) -> DataFrame:
    """Resize decoded images to ``size`` by ``size``. Images already at that size are unchanged."""
    packed_df = images_df.withColumn(
        "picture", F.struct("width", "height", "pixels")
    ).drop(*_IMAGE_SCHEMA.names)

    def resize_image(image: dict) -> dict:
        pixels = np.frombuffer(image["pixels"], np.uint8).reshape(
            image["height"], image["width"], 3
        )
        return _to_image_record(pixels, size, weigh)

    return _with_image_columns(packed_df, "picture", resize_image)


def _to_image_record(
    pixels: np.ndarray | None, size: int | None, weigh: Filter
) -> dict:
    if pixels is None:
        return {"failure": _FAILED}
    if size and pixels.shape[:2] != (size, size):
        pixels = resize(pixels, size, weigh)
    return dict(
        zip(
            _IMAGE_SCHEMA.names,
            (pixels.shape[1], len(pixels), int(pixels.sum()), pixels.tobytes()),
        )
    )


def _with_image_columns(
    df: DataFrame, source: str, to_record: Callable[..., dict]
) -> DataFrame:
    """Replace the ``source`` column with the image columns returned by ``to_record``.

    Decoded pixels are far larger than their files, so each batch is emitted in chunks of bounded size.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, buffered_bytes = [], 0
            for rows_processed, value in enumerate(batch.column(source), start=1):
                records.append(to_record(value.as_py()))
                buffered_bytes += len(records[-1].get("pixels", b""))
                if buffered_bytes >= _BATCH_BYTES or rows_processed == batch.num_rows:
                    metadata = batch.drop_columns(source).slice(
                        rows_processed - len(records), len(records)
                    )
                    images = pa.RecordBatch.from_pylist(records, _IMAGE_SCHEMA)
                    yield pa.record_batch(
                        metadata.columns + images.columns,
                        metadata.column_names + images.column_names,
                    )
                    records, buffered_bytes = [], 0

    return df.mapInArrow(
        convert,
        f"{df.drop(source).schema.toDDL()}, {from_arrow_schema(_IMAGE_SCHEMA).toDDL()}",
    )
