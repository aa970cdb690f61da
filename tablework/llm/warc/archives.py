"""Write pages to indexed WARC files, and read back only the records selected by an index query."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablework.llm.arrays import size_bounded_batches
from tablework.llm.frames import intermediate_tables, materialize
from tablework.llm.warc import records
from tablework.session import repartition_small_scan, get_task_count
from tablework.sources.filesystem import HadoopPath
from tablework.sources.named_files import ExecutorFolder
from tablework.sources.versions import publish_version, require_version

MIN_REVISIT_BYTES = 1_000

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})
_MAX_RECORDS_PER_FILE = 100_000

Extent = tuple[str, int, int]


class Archive:
    """A published set of ``.warc.gz`` files and their index."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.folder = require_version(spark, root, "web archive")

    def index(self) -> DataFrame:
        """Return each record's ``file``, ``offset`` and ``length``, plus all :class:`.Record` fields except the payload."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(
        self, index_rows: DataFrame, gap_bytes: int = 2**16, read_bytes: int = 2**22
    ) -> DataFrame:
        """Read, parse and verify the :class:`.Record` for each row of ``index_rows``.

        Rows are range-partitioned and sorted by file and offset, so many tasks can read one file in parallel.
        Records at most ``gap_bytes`` apart are coalesced into a single read of up to ``read_bytes``.
        """
        uri = HadoopPath(self._spark, self.folder).uri()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = ExecutorFolder(uri)
            for group in coalesce_extents(_iter_rows(batches), gap_bytes, read_bytes):
                (file, start, _), (_, last_offset, last_length) = group[0], group[-1]
                data = folder.read(file, start, last_offset + last_length - start)
                yield _to_record_batch(
                    [
                        records.unpack(data[pos - start : pos - start + size])
                        for _, pos, size in group
                    ],
                    _RECORD_SCHEMA,
                )

        extents = index_rows.select("file", "offset", "length")
        partitioned = extents.repartitionByRange(
            get_task_count(self._spark), "file", "offset"
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for ``index_rows``, resolving revisits to their response's HTML."""
        response_key = F.struct(
            F.coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
        ).alias("holder")
        requested = index_rows.select("page_id", "url", response_key)
        responses = (
            self.index()
            .where("record_type = 'response'")
            .withColumn("holder", response_key)
        )
        matched_responses = responses.join(
            requested.select("holder").distinct(), "holder"
        ).dropDuplicates(["holder"])
        payloads = self.read(matched_responses).select(
            response_key, F.col("payload").cast("string").alias("html")
        )
        return requested.join(payloads.hint("merge"), "holder").drop("holder")


def write_archive(
    pages: DataFrame,
    root: str,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> Archive:
    """Publish an indexed archive under ``root``, with one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``revisit_bytes`` are deduplicated: the copy with the largest ID is stored and the rest become
    revisits. Tasks stream records into files of about ``file_bytes``. Each task attempt uses unique file names, and
    only the successful attempt's index rows are committed, so a lost executor cannot corrupt the archive.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL is ``about:blank`` in the
    record but unchanged in the index. Null IDs sort lowest. Duplicate rows each get a record, and rows tied for the
    largest ID are all written as responses. Other columns are ignored. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages_with_refs = _with_revisit_references(pages, revisit_bytes)
    with publish_version(spark, root) as folder:
        uri = HadoopPath(spark, folder).uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (
                records.build_record(*row)
                for row in _iter_rows(size_bounded_batches(batches, "payload"))
            )
            for first_record in pending:
                yield _write_file(
                    ExecutorFolder(uri),
                    chain([first_record], pending),
                    date,
                    file_bytes,
                )

        pages_with_refs.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return Archive(spark, folder)


def coalesce_extents(
    extents: Iterable[Extent], gap_bytes: int, read_bytes: int
) -> Iterator[list[Extent]]:
    """Group sorted (file, offset, length) extents so that each group can be fetched with one range read."""
    group: list[Extent] = []
    for file, offset, length in extents:
        if group:
            (group_file, start, _), (_, last_offset, last_length) = group[0], group[-1]
            if (
                file != group_file
                or offset - last_offset - last_length > gap_bytes
                or offset + length - start > read_bytes
            ):
                yield group
                group = []
        group.append((file, offset, length))
    if group:
        yield group


def _with_revisit_references(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and ``refers_to``, which is set only for revisits.

    Revisits are identified from IDs and digests alone, then joined back on both. This avoids shuffling identical
    payloads to one partition, where they would compress so well that Spark would not detect the skew.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    rows = repartition_small_scan(
        pages.select(F.col("page_id").cast("long"), url, payload.alias("payload"))
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    join_key = F.struct("page_id", "content").alias("key")
    with intermediate_tables() as persist:
        digests = persist(
            rows.where(F.length("payload") >= revisit_bytes).select(
                "page_id", "content"
            ),
            "payload-digests",
        )
        groups = digests.groupBy("content").agg(
            F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
        )
        duplicates = digests.join(
            persist(groups.where("copies > 1"), "repeated-payloads"), "content"
        )
        revisits = materialize(
            duplicates.where("not page_id <=> refers_to")
            .select(join_key, "refers_to")
            .distinct(),
            "revisits",
        )
    return (
        rows.withColumn("key", join_key)
        .join(revisits, "key", "left")
        .select("page_id", "url", "payload", "refers_to")
    )


def _write_file(
    folder: ExecutorFolder,
    pending: Iterator[records.Record],
    date: str,
    file_bytes: int,
) -> pa.RecordBatch:
    """Write pending records until the file reaches its size or record limit, and return their index rows."""
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    index_rows = []

    def iter_gzip_members() -> Iterator[bytes]:
        member = records.serialize_warcinfo(file_name, date)
        offset = len(member)
        yield member
        for record in pending:
            member = records.serialize_record(record, date)
            index_rows.append((*record[:-1], file_name, offset, len(member)))
            offset += len(member)
            yield member
            if offset >= file_bytes or len(index_rows) == _MAX_RECORDS_PER_FILE:
                return

    folder.write(file_name, iter_gzip_members())
    return _to_record_batch(index_rows, _INDEX_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema)
