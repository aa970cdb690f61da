import random
import unicodedata
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tablework.plans.documents import inverted_index, queries, sql
from tablework.session import get_task_count
from tablework.sources.text_files import read_numbered_lines
from tablework.streaming.runner import AVAILABLE_NOW
from tests.support import assert_matches_sql, collect_tuples


def test_a_folder_of_documents_is_numbered_and_indexed(spark, data_folder, tmp_path):
    tables = str(data_folder / "sf0.001")
    texts = tmp_path / "texts"
    stop_words = tmp_path / "stop_words.txt"
    texts.mkdir()
    for doc_id, text in collect_tuples(queries.load_documents(spark, tables).dropna()):
        (texts / f"{doc_id}.txt").write_bytes(text.encode())
    stop_words.write_bytes(
        "\n".join(
            word for (word,) in collect_tuples(queries.load_stop_list(spark, tables))
        ).encode()
    )

    assert_matches_sql(
        read_numbered_lines(spark, str(texts)), sql.NUMBERED_LINES, tables
    )
    index = inverted_index.build_index(
        spark, str(texts), str(stop_words), f"{tmp_path}/index"
    )
    assert_matches_sql(index, sql.INVERTED_INDEX, tables)


@pytest.mark.parametrize("segment_bytes", [20, 10_000])
def test_a_word_in_every_line_is_joined_from_bounded_segments(
    spark, frame, tmp_path, segment_bytes
):
    (tmp_path / "texts").mkdir()
    for name, text in {
        "9.txt": "Rain rain\n" * 60,
        "10.txt": "the\r\n\rRÄIN für",
        "x.txt": "rain",
    }.items():
        (tmp_path / "texts" / name).write_bytes(text.encode())
    lines = inverted_index.read_segmented_lines(
        spark, f"{tmp_path}/texts", segment_bytes
    )
    segments = inverted_index.build_segment_postings(
        lines, frame([(" THE\t",), ("für",)], "entry string")
    )
    assert (
        max(len(text) for (text,) in collect_tuples(segments.select("text")))
        <= segment_bytes
    )
    inverted_index.publish_index(segments, str(tmp_path))
    every_line = ", ".join(map(str, range(1, 61)))
    assert sorted(
        line
        for part in tmp_path.glob("*/part-*")
        for line in part.read_text().splitlines(keepends=True)
    ) == [
        "fur\t(10.txt, 3)\n",
        f"rain\t(10.txt, 3) (9.txt, {every_line}) (x.txt, 1)\n",
    ]


@pytest.mark.parametrize("segment_bytes", [20, 10_000])
def test_segments_are_cut_once_with_or_without_large_files(
    spark, tmp_path, monkeypatch, segment_bytes
):
    (tmp_path / "a.txt").write_text("rain\n" * 12)
    (tmp_path / "b.txt").write_text("snow")
    last_split_seen = spark.sparkContext.accumulator(0)
    running_sums = inverted_index.with_running_sums

    @F.udf("bigint")
    def watched(so_far, total):
        last_split_seen.add(so_far == total)
        return so_far

    def watched_sums(*arguments, **options):
        summed = running_sums(*arguments, **options)
        return summed.filter(
            watched.asNondeterministic()("bytes_so_far", "bytes_total") > 0
        )

    monkeypatch.setattr(inverted_index, "with_running_sums", watched_sums)
    assert (
        len(
            collect_tuples(
                inverted_index.read_segmented_lines(spark, str(tmp_path), segment_bytes)
            )
        )
        == 13
    )
    assert last_split_seen.value == 1


@pytest.mark.parametrize(
    "files, expected",
    [
        ({}, []),
        (
            {
                "empty.txt": "",
                "blank.txt": "\n",
                "_SUCCESS": "a marker longer than a split",
            },
            [],
        ),
        (
            {"a.txt": "the\nrain\n", "in/b.txt": "the\nrain\n"},
            [("rain", "(a.txt, 2) (in/b.txt, 2)")],
        ),
        (
            {"a.txt": "the\nrain\nx", "b.txt": "x"},
            [("rain", "(a.txt, 2)"), ("x", "(a.txt, 3) (b.txt, 1)")],
        ),
    ],
)
def test_empty_files_and_files_about_as_long_as_a_split_are_indexed(
    spark, tmp_path, monkeypatch, files, expected
):
    (tmp_path / "texts/in").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "texts" / name).write_text(text)
    (tmp_path / "stop.txt").write_text("the")
    monkeypatch.setattr(inverted_index, "SEGMENT_BYTES", len("the\nrain\n"))
    index = inverted_index.build_index(
        spark, f"{tmp_path}/texts", f"{tmp_path}/stop.txt", f"{tmp_path}/index"
    )
    assert collect_tuples(index) == expected


def test_the_stream_resumes_without_doubled_postings(frame, land, tmp_path):
    def follow(*documents: tuple, stop_at: int = -1) -> list[tuple]:
        stream = land(documents, inverted_index.DOCUMENT_SCHEMA)
        text = F.when(F.col("doc_id") == stop_at, F.raise_error("stopped")).otherwise(
            F.col("text")
        )
        paths = f"{tmp_path}/postings", f"{tmp_path}/progress"
        stop_list = frame([("the",)], "entry string")
        return collect_tuples(
            inverted_index.stream_document_postings(
                stream.withColumn("text", text), stop_list, *paths, AVAILABLE_NOW
            )
        )

    assert follow((1, "a\n\rÄ a"), (2, None), (3, "The"), (4, "")) == [("a", 1, [1, 3])]
    with pytest.raises(Exception, match="stopped"):
        follow((5, "b"), (6, "b a"), stop_at=6)
    assert follow() == [("a", 1, [1, 3]), ("a", 6, [1]), ("b", 5, [1]), ("b", 6, [1])]


def test_words_agree_with_pythons_unicode_tables(frame):
    draw = random.Random(15)
    alphabet = "aZéÅﬁ²½ǅİßẞΣςЙ한東٣Ⅷ①\u0301\u200d\0\x85\u2028\ufeff😀_'- \t"
    texts = ["".join(draw.choices(alphabet, k=40)) for _ in range(200)]
    expected = set()
    for doc_id, text in enumerate(texts):
        decomposed = unicodedata.normalize("NFD", unicodedata.normalize("NFKC", text))
        bare = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()
        runs = groupby(bare, lambda char: char.isalpha() or char.isdecimal())
        expected |= {("".join(run), doc_id) for is_word, run in runs if is_word}
    documents = frame(enumerate(texts), inverted_index.DOCUMENT_SCHEMA)
    found = inverted_index.build_document_postings(documents, frame([], "entry string"))
    assert set(collect_tuples(found.drop("line_numbers"))) == expected


def test_more_text_is_indexed_by_more_tasks(spark, tmp_path, monkeypatch):
    (tmp_path / "texts").mkdir()
    text = "".join(f"w{number:04d} rain\n" for number in range(2000))
    (tmp_path / "texts/a.txt").write_text(text)
    (tmp_path / "stop.txt").write_text("w0000")
    monkeypatch.setattr(
        inverted_index, "SEGMENT_BYTES", len(text) // (2 * get_task_count(spark))
    )
    index = inverted_index.build_index(
        spark, f"{tmp_path}/texts", f"{tmp_path}/stop.txt", f"{tmp_path}/index"
    )
    expected = {f"w{number:04d}": f"(a.txt, {number + 1})" for number in range(1, 2000)}
    assert dict(collect_tuples(index)) == expected | {
        "rain": f"(a.txt, {', '.join(map(str, range(1, 2001)))})"
    }
    assert len(list(tmp_path.glob("index/*/part-*"))) > 6 * get_task_count(spark)


def test_only_postings_of_documents_that_came_again_are_merged(
    frame, land, tmp_path, plan_of
):
    def follow(*documents: tuple):
        stream = land(documents, inverted_index.DOCUMENT_SCHEMA)
        paths = (f"{tmp_path}/table", f"{tmp_path}/progress")
        return inverted_index.stream_document_postings(
            stream, frame([], "entry string"), *paths, AVAILABLE_NOW
        )

    follow((1, "a b"), (None, "a"))
    assert "Exchange" not in plan_of(follow((2, "a")))
    revised = follow((1, "\na"), (None, "\n\na"))
    assert collect_tuples(revised) == [
        ("a", 1, [2]),
        ("a", 2, [1]),
        ("a", None, [3]),
        ("b", 1, [1]),
    ]


@pytest.fixture
def add_batch(frame, land, tmp_path):
    """Lands documents as one more batch and returns the postings once the stream has caught up."""

    def add(*documents: tuple):
        stream = land(documents, inverted_index.DOCUMENT_SCHEMA)
        paths = (f"{tmp_path}/table", f"{tmp_path}/progress")
        return inverted_index.stream_document_postings(
            stream, frame([("the",), (None,)], "entry string"), *paths, AVAILABLE_NOW
        )

    return add


def test_documents_that_came_again_are_found_without_reading_postings(
    add_batch, tmp_path
):
    add_batch((1, "a b"), (2, "a"))
    stored = {file: file.read_bytes() for file in tmp_path.glob("table/*/*.parquet")}
    # The stored postings are corrupted on purpose for a while, so that reading them would fail.
    for file, content in stored.items():
        file.write_bytes(bytes(len(content)))
    postings = add_batch((1, "\na"))
    for file, content in stored.items():
        file.write_bytes(content)
    assert stored and collect_tuples(postings) == [
        ("a", 1, [2]),
        ("a", 2, [1]),
        ("b", 1, [1]),
    ]


def test_the_stream_takes_empty_batches_missing_values_and_repeated_ids(
    add_batch, tmp_path
):
    assert collect_tuples(add_batch()) == [] and not (tmp_path / "table").exists()
    assert (
        collect_tuples(add_batch((1, None), (2, ""))) == []
        and (tmp_path / "table").exists()
    )
    add_batch((1, "a"), (1, "a\na"), (2, "b"), (None, "c"), (3, "d"))
    postings = add_batch((2, None), (3, "The"), (None, "\nc"))
    assert collect_tuples(postings) == [
        ("a", 1, [1, 1, 2]),
        ("b", 2, [1]),
        ("c", None, [2]),
        ("d", 3, [1]),
    ]
