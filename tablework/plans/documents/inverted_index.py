"""Build an inverted index that maps each word to the files and lines containing it."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.numbers import sum_or_zero
from tablework.functions.text import normalize_text, strip, tokenize
from tablework.operators.ordering import with_running_sums
from tablework.session import materialize, get_task_count, get_task_count_for_workload
from tablework.sources.keyed_table import KeyedTable
from tablework.sources.named_files import write_files
from tablework.sources.text_files import (
    SPLIT_BYTES,
    plan_file_splits,
    list_text_files,
    read_split_lines,
    split_lines,
)
from tablework.sources.versions import publish_version, require_version
from tablework.streaming.runner import DEFAULT_INTERVAL_SECONDS, for_each_batch

DOCUMENT_SCHEMA = "doc_id bigint, text string"
POSTINGS_SCHEMA = "word string, doc_id bigint, line_numbers array<bigint>"

# Text per task, sized so its tokens (about 10x the size of the text) can be sorted in memory.
SEGMENT_BYTES = 16 * 2**20
_FILES_PER_TASK = 4


def estimate_task_count(documents: DataFrame) -> int:
    """Return the task count needed for at most one segment of ``text`` per task, or 0 for empty input."""
    row_count, text_bytes = documents.agg(
        F.count("*"), sum_or_zero(F.octet_length("text"))
    ).first()
    return (
        get_task_count_for_workload(documents.sparkSession, text_bytes, SEGMENT_BYTES)
        if row_count
        else 0
    )


def tokenize_lines(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Explode each ``line`` into distinct lowercase, accent-stripped words and remove stop words.

    ``stop_list`` has a single column. Its entries are trimmed and lowercased but keep their accents.
    """
    stop_words = stop_list.select(F.lower(strip(stop_list[0])).alias("word"))
    return (
        lines.withColumn("line", normalize_text("line"))
        .withColumn("word", F.explode(F.array_distinct(tokenize("line"))))
        .drop("line")
        .join(stop_words, "word", "anti")
    )


def read_segmented_lines(
    spark: SparkSession, text_folder: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Read a folder as numbered lines, with a ``segment_no`` that increases in file name order.

    Segment boundaries are computed from the file listing alone. Segments are capped at roughly ``segment_bytes``
    and are smaller when needed to give every task a segment.
    """
    size_metrics = Observation()
    files = list_text_files(spark, text_folder, size_metrics)
    return _read_segmented_lines(
        files, size_metrics.get["largest"], text_folder, segment_bytes
    )


def _read_segmented_lines(
    files: DataFrame, max_file_bytes: int, text_folder: str, segment_bytes: int
) -> DataFrame:
    split_bytes = min(SPLIT_BYTES, segment_bytes)
    spark = files.sparkSession
    splits = plan_file_splits(files, split_bytes)
    length = F.col("end") - F.col("start")
    running_totals = with_running_sums(
        splits, {"bytes": length}, ["file_path", "start"], by=[]
    )
    target_bytes = F.least(
        F.ceil(F.col("bytes_total") / get_task_count(spark)), F.lit(segment_bytes)
    )
    segment_no = (
        F.call_function("div", F.col("bytes_so_far") - length, target_bytes)
        .cast("int")
        .alias("segment_no")
    )
    segmented = running_totals.select(*splits.columns, segment_no)
    if max_file_bytes <= split_bytes:
        return read_split_lines(segmented, text_folder, all_whole=True)
    # Whole and partial files are read separately, so materialize to avoid recomputing the segments for each read.
    return read_split_lines(materialize(segmented), text_folder)


def build_segment_postings(
    lines: DataFrame, stop_list: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Build postings per word and segment from :func:`read_segmented_lines`, including the first and last file.

    Each task indexes whole segments, so the text is shuffled instead of its many tokens. This also bounds each
    word's aggregation buffer by the segment size, regardless of word frequency or file length.
    """
    entries = F.col("entries")

    def format_entry(entry: Column, index: Column) -> Column:
        separator = F.when(
            index > 0,
            _posting_separator(F.get(entries, index - 1).file_name, entry.file_name),
        )
        return F.concat_ws("", separator, entry.line_no.cast("string"))

    return (
        tokenize_lines(
            lines.repartitionById(
                tasks or get_task_count(lines.sparkSession), "segment_no"
            ),
            stop_list,
        )
        .groupBy("word", "segment_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("file_name", "line_no"))).alias(
                "entries"
            )
        )
        .select(
            "word",
            "segment_no",
            F.element_at(entries, 1).file_name.alias("first_file"),
            F.element_at(entries, -1).file_name.alias("last_file"),
            F.array_join(F.transform(entries, format_entry), "").alias("text"),
        )
    )


def publish_index(
    segments: DataFrame, index_path: str, tasks: int | None = None
) -> None:
    """Publish text files with one line per word, such as ``rain<TAB>(a.txt, 1, 5) (b.txt, 3)``.

    Each line is written one segment at a time, so it does not need to fit in a task's memory.
    """
    spark = segments.sparkSession
    tasks = tasks or get_task_count(spark)
    part_file = F.format_string(
        "part-%05d.txt", F.pmod(F.xxhash64("word"), F.lit(tasks * _FILES_PER_TASK))
    )
    word_window = Window.partitionBy("file_path", "word").orderBy("segment_no")
    previous_file = F.lag("last_file").over(word_window)
    line_start = F.concat("word", F.lit("\t("), "first_file", F.lit(", "))
    content = F.concat_ws(
        "",
        F.when(previous_file.isNull(), line_start).otherwise(
            _posting_separator(previous_file, F.col("first_file"))
        ),
        "text",
        F.when(F.lead("segment_no").over(word_window).isNull(), ")\n"),
    )
    fragments = (
        segments.withColumn("file_path", part_file)
        .repartition(tasks, "file_path")
        .withColumn("content", content)
    )
    with publish_version(spark, index_path) as folder:
        write_files(fragments, folder, order_by=["word", "segment_no"], tasks=tasks)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Read the published index into ``word`` and ``postings`` columns."""
    fields = F.split("value", "\t", 2)
    lines = spark.read.text(require_version(spark, index_path, "index"), lineSep="\n")
    return lines.select(fields[0].alias("word"), fields[1].alias("postings"))


def build_index(
    spark: SparkSession, text_folder: str, stop_word_file: str, index_path: str
) -> DataFrame:
    """Index a folder of UTF-8 text files, excluding the words in ``stop_word_file``.

    Each stage runs one task per segment, so larger inputs increase the task count rather than the sort size.
    """
    size_metrics = Observation()
    files = list_text_files(spark, text_folder, size_metrics)
    tasks = get_task_count_for_workload(spark, size_metrics.get["total"], SEGMENT_BYTES)
    lines = _read_segmented_lines(
        files, size_metrics.get["largest"], text_folder, SEGMENT_BYTES
    )
    publish_index(
        build_segment_postings(lines, spark.read.text(stop_word_file), tasks),
        index_path,
        tasks,
    )
    return read_index(spark, index_path)


def build_document_postings(
    documents: DataFrame, stop_list: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return one row per word and ``doc_id``, with the sorted line numbers where the word occurs.

    Repartitioning by document before tokenizing avoids shuffling the much larger number of token rows.
    """
    texts = documents.select("doc_id", "text").repartition(
        tasks or max(estimate_task_count(documents), 1), "doc_id"
    )
    tokens = tokenize_lines(split_lines(texts), stop_list)
    return tokens.groupBy("word", "doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("line_numbers")
    )


def stream_document_postings(
    documents: DataFrame,
    stop_list: DataFrame,
    postings_path: str,
    progress_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Upsert each micro-batch's postings into the postings table without rereading earlier documents."""
    spark = documents.sparkSession
    postings = KeyedTable(
        spark, postings_path, POSTINGS_SCHEMA, ["word", "doc_id"], arrives_by=["doc_id"]
    )

    def upsert_batch(batch: DataFrame) -> None:
        if tasks := estimate_task_count(batch):
            postings.upsert(
                build_document_postings(batch, stop_list, tasks), arrivals=batch
            )

    for_each_batch(
        documents, upsert_batch, progress_path, interval_seconds, skip_empty=False
    )
    return postings.read()


def _posting_separator(previous_file: Column, file: Column) -> Column:
    """Return the separator between line numbers: a comma within a file, otherwise the start of a new posting."""
    return F.when(previous_file == file, ", ").otherwise(
        F.concat(F.lit(") ("), file, F.lit(", "))
    )
