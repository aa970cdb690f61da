import json
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tablework.functions.jpeg import encode_jpeg
from tablework.functions.png import decode_png, encode_png
from tablework.functions.resampling import bilinear, resize
from tablework.operators.images import decode_images, resize_pictures
from tablework.plans.xray import queries, training
from tablework.plans.xray.augmentation import (
    AugmentationParams,
    split_batches,
    normalize_images,
    stack_images,
)
from tablework.plans.xray.conversion import resize_images
from tablework.plans.xray.evaluation import evaluate_findings
from tablework.plans.xray.evolution import run_evolutionary_search
from tablework.plans.xray.manifest import FINDINGS, build_manifest
from tablework.plans.xray.pixel_store import build_pixel_store, read_pixel_store
from tablework.session import materialize
from tablework.sources.file_stores import FolderStore, TableStore
from tests.support import assert_same_rows, collect_dicts, collect_tuples

FILE_SCHEMA = "file_path string, file_bytes binary"
ENTRY_SCHEMA = "image_index string, finding_labels string, patient_id bigint"
IMAGE = np.random.default_rng(13).integers(256, size=(19, 10, 3), dtype=np.uint8)

# Synthetic dataset that deliberately includes corrupt files and files that should be ignored.
SOURCE_FILES = {
    "source/a/images/one.PNG": encode_png(IMAGE),
    "source/a/images/twice.jpeg": encode_png(IMAGE[:2]),
    "source/a-b/images/twice.jpeg": encode_png(IMAGE[:3]),
    "source/a/images/cut.png": encode_png(IMAGE)[:-1],
    "source/a/images/empty.png": b"",
    "source/a/images/deeper/stray.png": encode_png(IMAGE),
    "source/a/images/stray.png.tmp": encode_png(IMAGE),
    "resized/a/images/twice.jpeg": b"done before",
}


@pytest.fixture
def folder_store(spark, tmp_path):
    for path, content in SOURCE_FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    return FolderStore(spark, str(tmp_path))


def test_jpeg_images_round_trip_through_spark_decoder(frame):
    smooth = resize(IMAGE[:3, :3], 21)
    files = {
        "noisy": encode_jpeg(IMAGE),
        "smooth": encode_jpeg(smooth),
        "cut": encode_jpeg(IMAGE)[:-40],
    }
    # Synthetic bytes with JPEG markers but no image data.
    files["marks only"] = b"\xff\xd8 \xff\xda \xff\xd9"
    rows_by_path = {
        row["file_path"]: row
        for row in collect_dicts(decode_images(frame(files.items(), FILE_SCHEMA)))
    }
    assert rows_by_path["cut"]["pixels"] is rows_by_path["marks only"]["pixels"] is None
    for name, pixels in (("noisy", IMAGE), ("smooth", smooth)):
        decoded = np.frombuffer(rows_by_path[name]["pixels"], np.uint8).reshape(
            rows_by_path[name]["height"], rows_by_path[name]["width"], 3
        )
        assert np.abs(decoded.astype(int) - pixels).max() <= 8


def test_decode_images_reads_once_and_distinguishes_oversized_from_corrupt(
    spark, frame
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    files = {
        "jpeg": encode_jpeg(IMAGE[:2]),
        "large": encode_png(IMAGE),
        "small": encode_png(IMAGE[:2]),
        "x": b"",
    }
    decoded = decode_images(
        frame(files.items(), FILE_SCHEMA).mapInArrow(count_rows, FILE_SCHEMA),
        most_pixels=100,
    )
    assert [row["failure"] for row in collect_dicts(decoded, "file_path")] == [
        None,
        "too_large",
        None,
        "failed",
    ]
    assert rows_read.value == len(files)


def test_rerun_skips_already_converted_images(folder_store, tmp_path, reports):
    def convert(**options) -> dict[str, str]:
        results = resize_images(folder_store, str(tmp_path), size=4, **options)
        return {
            path.removeprefix("resized/"): status
            for _, path, status in collect_tuples(results)
        }

    expected_failures = {"a/images/cut.png": "failed", "a/images/empty.png": "failed"}
    assert convert() == expected_failures | {
        "a/images/one.PNG": "converted",
        "a-b/images/twice.jpeg": "converted",
    }
    assert "Converted 2 images; 2 failed." in reports.text
    assert np.array_equal(
        decode_png((tmp_path / "resized/a/images/one.PNG").read_bytes()),
        resize(IMAGE, 4),
    )
    assert convert() == expected_failures
    assert convert(image_format="jpg")["a/images/one.jpg"] == "converted"
    assert (tmp_path / "resized/a/images/one.jpg").read_bytes() == encode_jpeg(
        resize(IMAGE, 4)
    )


def test_pixel_store_indexes_file_names_and_preserves_pixels(
    spark, folder_store, tmp_path
):
    assert collect_tuples(build_pixel_store(folder_store, f"{tmp_path}/store")) == [
        ("cut.png", 0, "source/a/images/cut.png", None, None, None),
        ("empty.png", 1, "source/a/images/empty.png", None, None, None),
        ("one.PNG", 2, "source/a/images/one.PNG", 10, 19, IMAGE.sum()),
        ("twice.jpeg", 3, "source/a-b/images/twice.jpeg", 10, 3, IMAGE[:3].sum()),
    ]
    assert (
        read_pixel_store(spark, f"{tmp_path}/store")
        .filter("image_no = 2")
        .first()
        .pixels
        == IMAGE.tobytes()
    )
    metadata = json.loads((tmp_path / "store/v0000001/metadata.json").read_text())
    assert (metadata["image_count"], metadata["failed_count"], metadata["dtype"]) == (
        4,
        2,
        "uint8",
    )
    assert (
        dict(
            spark.read.json(f"{tmp_path}/store/v0000001/{metadata['index']}").collect()
        )["twice.jpeg"]
        == 3
    )


@pytest.fixture(scope="module")
def data_set(frame, tmp_path_factory):
    """Return the manifest and pixel store path for synthetic images of 205 patients.

    A bright band at the top of an image indicates Edema, and one at the bottom indicates Mass.
    """
    rng = np.random.default_rng(14)
    files = {"source/a/images/broken.png": b"?"}
    entries = [("missing.png", None, 0)]
    for i in range(1025):
        has_finding = rng.random(2) < 0.4
        pixels = (
            rng.integers(120, size=(8, 8, 3))
            + 100 * np.repeat([has_finding[0], 0, 0, has_finding[1]], 2)[:, None, None]
        )
        files[f"source/a/images/{i}.png"] = encode_png(pixels.astype(np.uint8))
        entries.append(
            (f"{i}.png", "|".join(np.array(["Edema", "Mass"])[has_finding]), i // 5)
        )
    names = [name for name, _, _ in entries]
    files["source/a/train_val_list.txt"] = "\n".join(names[:796] + names[:9]).encode()
    files["source/a/test_list.txt"] = "\n".join(names[795:]).encode()
    store = TableStore(frame(files.items(), FILE_SCHEMA))
    pixel_store_path = str(tmp_path_factory.mktemp("pixels"))
    build_pixel_store(store, pixel_store_path)
    return (
        materialize(build_manifest(frame(entries, ENTRY_SCHEMA), store)),
        pixel_store_path,
    )


def test_manifest_holds_out_ten_percent_of_patients_for_validation(data_set):
    rows = collect_dicts(data_set[0])
    patients = {
        split: {row["patient_id"] for row in rows if row["split"] == split}
        for split in ("train", "val")
    }
    assert len(rows) == 1027 and (len(patients["train"]), len(patients["val"])) == (
        144,
        15,
    )
    assert not patients["train"] & patients["val"]
    (missing,) = (row for row in rows if row["image_index"] == "missing.png")
    assert missing["image_no"] is None and missing["label_flags"] == [0] * len(FINDINGS)


def test_training_converges_and_resumes_consistently_across_arrow_batch_sizes(
    spark, data_set, tmp_path, configure
):
    manifest, pixel_store_path = data_set
    full_run = collect_tuples(
        training.train_network(*data_set, f"{tmp_path}/straight", epochs=5, size=32)
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    training.train_network(*data_set, f"{tmp_path}/stopped", epochs=2, size=32)
    assert_same_rows(
        collect_tuples(
            training.train_network(*data_set, f"{tmp_path}/stopped", epochs=5, size=32)
        ),
        full_run,
    )
    ((*_, test_auc),) = [row for row in full_run if row[5]]
    assert full_run[-1][2] < full_run[0][2] / 3

    scored = materialize(
        training.run_inference(spark, pixel_store_path, f"{tmp_path}/stopped")
    )
    test_df = manifest.filter("split = 'test'").join(
        scored.withColumnRenamed("file_name", "image_index"), "image_index"
    )
    metrics = collect_dicts(evaluate_findings(test_df))
    assert {row["finding"] for row in metrics if row["auc"]} == {"Edema", "Mass"}
    assert test_auc == pytest.approx(metrics[0]["mean_auc"]) and test_auc > 0.98
    for row in collect_dicts(scored):
        expected_findings = row["scores"] and [
            name for name, score in zip(FINDINGS, row["scores"]) if score >= 0.5
        ]
        assert row["findings"] == expected_findings and (expected_findings is None) == (
            row["file_name"] == "broken.png"
        )
        assert row["status"] == ("failed" if expected_findings is None else "scored")


def test_training_raises_without_validation_split(data_set, tmp_path):
    manifest, pixel_store_path = data_set
    with pytest.raises(ValueError, match="held out"):
        training.train_network(
            manifest.filter("split <> 'val'"), pixel_store_path, str(tmp_path), size=8
        )


def test_network_meets_mean_auc_threshold(spark, tables):
    assert queries.network_evaluation(spark, tables).first().mean_auc > 0.8


def augment_pixel_by_pixel(image: np.ndarray, params: dict) -> np.ndarray:
    size = len(image)
    angle = math.radians(params["angle"])
    source = image[:, ::-1] if params["flipped"] else image
    values = np.zeros(image.shape)
    for y, x in np.ndindex(size, size):
        src_point = complex(x + 0.5 - size / 2, size / 2 - y - 0.5) * complex(
            math.cos(angle), -math.sin(angle)
        )
        src_y = math.floor(size / 2 - src_point.imag)
        src_x = math.floor(size / 2 + src_point.real)
        values[y, x] = (
            source[src_y, src_x] if 0 <= src_y < size and 0 <= src_x < size else 0
        )
    for adjustment in ("brightness", "contrast")[
        :: 1 if params["brightness_first"] else -1
    ]:
        pivot = (
            (values @ [0.299, 0.587, 0.114]).mean() if adjustment == "contrast" else 0
        )
        values = (pivot + (values - pivot) * params[adjustment]).clip(0, 255)
    return (
        ((values / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225])
        .transpose(2, 0, 1)
        .ravel()
    )


def test_augmentation_applies_uniformly_sampled_params_per_epoch(spark, data_set):
    first_epoch, second_epoch = (
        collect_dicts(
            training.build_epoch_input(*data_set, epoch, size=12), "image_index"
        )
        for epoch in (1, 2)
    )
    pixels_by_name = {
        row["file_name"]: row["pixels"]
        for row in collect_dicts(read_pixel_store(spark, data_set[1]))
    }
    for row in first_epoch[:40]:
        image = resize(
            np.frombuffer(pixels_by_name[row["image_index"]], np.uint8).reshape(
                8, 8, 3
            ),
            12,
            bilinear,
        )
        np.testing.assert_allclose(
            row["pixels"], augment_pixel_by_pixel(image, row), atol=1e-5
        )

    params = np.hstack(
        [
            [list(row.values())[1:6] for row in rows]
            for rows in (first_epoch, second_epoch)
        ]
    )
    assert np.abs(np.corrcoef(params.T) - np.eye(10)).max() < 0.15
    assert np.histogram(params[:, 1], 4, (-10, 10))[0] / len(params) == pytest.approx(
        [0.25] * 4, abs=0.06
    )
    assert [params[:, 2:4].min(), params[:, 2:4].max()] == pytest.approx(
        [0.9, 1.1], abs=0.002
    )


def test_evolutionary_search_mutates_one_hyperparameter_of_best_trial_and_resumes(
    spark, data_set, tmp_path
):
    full_run = collect_tuples(
        run_evolutionary_search(
            *data_set, f"{tmp_path}/straight", generations=4, epochs=1, size=8
        )
    )
    run_evolutionary_search(
        *data_set, f"{tmp_path}/stopped", generations=2, epochs=1, size=8
    )
    assert_same_rows(
        collect_tuples(
            run_evolutionary_search(
                *data_set, f"{tmp_path}/stopped", generations=4, epochs=1, size=8
            )
        ),
        full_run,
    )
    for generation, (_, _, auc, improved, *hyperparams) in enumerate(
        full_run[1:], start=1
    ):
        best_trial = max(full_run[:generation], key=lambda row: row[2])
        assert (
            improved == (auc > best_trial[2])
            and sum(new != old for new, old in zip(hyperparams, best_trial[4:])) == 1
        )
    assert (
        training.run_inference(spark, data_set[1], f"{tmp_path}/stopped").count()
        == 1026
    )


def test_greyscale_images_are_cached_with_one_channel_and_give_same_model_input():
    images = np.random.default_rng(16).integers(256, size=(6, 9, 9, 3), dtype=np.uint8)
    images[:4] = images[:4, :, :, :1]
    images[3, 8, 8, 2] ^= 1
    table = pa.table(
        {
            "key": range(6),
            "label_flags": [[n] for n in range(6)],
            "pixels": list(map(bytes, images)),
        }
    )
    greyscale, rgb = training._to_examples(table)
    assert (greyscale.inputs.shape, rgb.labels.tolist()) == (
        (3, 9, 9, 1),
        [[3], [4], [5]],
    )
    augment = AugmentationParams.draw(greyscale.keys, epoch=1).apply
    np.testing.assert_allclose(
        normalize_images(augment(greyscale.inputs)),
        normalize_images(augment(images[:3])),
        atol=1e-12,
    )


def test_cached_image_blocks_stay_within_byte_limit(data_set, monkeypatch):
    monkeypatch.setattr(training, "training_partitions", lambda df, _: df.coalesce(1))

    def count_rows_and_oversized(block) -> np.ndarray:
        return np.array(
            [
                sum(len(examples.keys) for examples in block),
                sum(examples.inputs.nbytes for examples in block) > 9 * 2**20,
            ]
        )

    with training.prepare_training_data(*data_set, size=128) as data:
        row_count, oversized_count = data.train.sum(count_rows_and_oversized)
    assert (row_count, oversized_count) == (
        data_set[0].filter("split = 'train' and image_no is not null").count(),
        0,
    )


def test_resize_skips_resampling_for_images_at_target_size(frame):
    def fail_if_called(offsets: np.ndarray) -> np.ndarray:
        raise AssertionError("The picture was filtered.")

    square = IMAGE[:10]
    images_df = frame(
        [("a", 10, 10, square.tobytes())],
        "name string, width int, height int, pixels binary",
    )
    assert (
        resize_pictures(images_df, 10, fail_if_called).first().pixels
        == square.tobytes()
    )
    assert np.array_equal(resize(square, 10), square) and np.array_equal(
        resize(square, 10, bilinear), square
    )


def test_augmenting_large_batch_stays_within_memory_limit():
    batch = pa.record_batch({"key": range(3000), "pixels": [bytes(32 * 32 * 3)] * 3000})
    augmented_count = 0
    tracemalloc.start()
    try:
        for chunk in split_batches(iter([batch])):
            augmented_count += len(
                normalize_images(
                    AugmentationParams.draw(chunk["key"].to_numpy(), 1).apply(
                        stack_images(chunk["pixels"])
                    )
                )
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert augmented_count == 3000 and peak_bytes < 16 * 2**20
