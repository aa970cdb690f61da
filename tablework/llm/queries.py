"""Queries that run the corpus operators with standard settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm import stages
from tablework.llm.frames import materialize, text_or_empty
from tablework.llm.mixing import mix_sources
from tablework.llm.near_duplicates.classes import near_duplicate_classes
from tablework.llm.neighbours.search import build_index, calibrate_probes, search
from tablework.llm.quality import assess_quality
from tablework.llm.sharding import assign_shards
from tablework.llm.substrings import remove_repeated_passages
from tablework.llm.toxicity import score_toxicity, train_toxicity_model
from tablework.llm.warc.archives import write_archive
from tablework.session import scratch_folder, repartition_small_scan
from tablework.sources.tables import load_table

NUM_SHARDS = 40
NUM_NEIGHBOURS = 5

_ROW_OVERHEAD_BYTES = 16


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 25% ``held_out`` split."""
    docs = _load_texts(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_toxicity_model(
        docs, load_table(spark, tables, "labels").filter(~held_out)
    )
    return score_toxicity(repartition_small_scan(docs), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Report the repeated passages removed from each document and the SHA-256 of its remaining words, space-joined."""
    deduplicated = remove_repeated_passages(_load_texts(spark, tables))
    kept_words = F.trim(
        F.regexp_replace(text_or_empty("text"), r"(?:[\t-\r]| \s)\s*", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(kept_words, 256).alias("kept_sha256"),
        "removed_spans",
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Sample the standard mixture, returning one row per document for each epoch that includes it."""
    docs = repartition_small_scan(load_table(spark, tables, "documents"))
    word_counts = materialize(
        docs.select("doc_id", "lang", "source", stages.word_count().alias("n_tokens")),
        "word-counts",
    )
    mixture = stages.standard_mixture()
    return mix_sources(word_counts, mixture, "n_tokens").withColumn(
        "domain", mixture.levels[0].column
    )


def duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(_load_texts(spark, tables))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    assessed = assess_quality(
        repartition_small_scan(_load_texts(spark, tables)),
        stages.quality_model(spark, tables),
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_probability"
    )


def sampled_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Sample distinct segmentations of each document, with their inclusion scores and decoding results."""
    return stages.encode_as_pieces(spark, _load_texts(spark, tables), tables)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to a web archive, read the records back through its index and return their metadata."""
    archive = write_archive(
        load_table(spark, tables, "pages"), scratch_folder(spark, "web-archive")
    )
    return archive.read(archive.index()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count and stratified by source."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("size")
    docs = load_table(spark, tables, "documents").select(
        "doc_id", "source", size, F.crc32(text).alias("text_crc32")
    )
    sharded = assign_shards(materialize(docs, "document-sizes"), NUM_SHARDS)
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest neighbours of embeddings whose id is divisible by 50, at a measured recall of 0.95."""
    embeddings = load_table(spark, tables, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    return search(
        index, queries, NUM_NEIGHBOURS, calibrate_probes(index, queries, NUM_NEIGHBOURS)
    )


def _load_texts(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "documents").select("doc_id", "text")
