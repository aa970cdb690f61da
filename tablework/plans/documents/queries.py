"""Text queries over a folder containing the ``documents`` and ``lookup_entries`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.nonces import search_nonces
from tablework.plans.documents.inverted_index import stream_document_postings
from tablework.session import scratch_folder, repartition_small_scan
from tablework.sources.tables import load_table, get_lookup_list
from tablework.streaming.replay import replay
from tablework.streaming.runner import AVAILABLE_NOW

TARGET_SUFFIX = bytes.fromhex("AB")


def load_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Load the ID and text of each document."""
    return load_table(spark, tables, "documents").select("doc_id", "text")


def load_stop_list(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw stop words from the lookup table."""
    return get_lookup_list(
        load_table(spark, tables, "lookup_entries"), "stop_word"
    ).select("entry_key")


def index_stream_update(spark: SparkSession, tables: str) -> DataFrame:
    """Replay all documents as a stream and return the resulting postings table."""
    scratch_dir = scratch_folder(spark, "postings")
    documents = replay(
        repartition_small_scan(load_documents(spark, tables)), f"{scratch_dir}/landing"
    )
    return stream_document_postings(
        documents,
        load_stop_list(spark, tables),
        f"{scratch_dir}/table",
        f"{scratch_dir}/progress",
        AVAILABLE_NOW,
    )


def nonce_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's digest and the smallest nonce that yields a digest ending in ``TARGET_SUFFIX``."""
    return search_nonces(
        repartition_small_scan(load_documents(spark, tables)),
        "doc_id",
        "text",
        TARGET_SUFFIX,
    )
