"""The corpus operators as commands: ``python -m tablework.llm --help``."""

from pyspark.sql import DataFrame, SparkSession

from tablework.cli import Job
from tablework.llm import stages
from tablework.llm.extraction.main_text import extract_main_text, train_extraction_model
from tablework.llm.mixing import MixtureLevel, Mixture, mix_sources
from tablework.llm.near_duplicates.classes import (
    SIMILARITY_THRESHOLD,
    drop_near_duplicates,
)
from tablework.llm.neighbours.search import build_index, calibrate_probes, search
from tablework.llm.pieces.encoding import decode_pieces, sample_segmentations
from tablework.llm.pieces.vocabulary import Vocabulary
from tablework.llm.quality import assess_quality, train_quality_model
from tablework.llm.sharding import assign_shards, write_shards
from tablework.llm.substrings import remove_repeated_passages
from tablework.llm.toxicity import (
    DEFAULT_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from tablework.llm.warc.archives import Archive, write_archive
from tablework.sources.filesystem import HadoopPath


def archive_pages(pages: DataFrame, archive_path: str) -> DataFrame:
    """Write pages as WARC files and return their index."""
    return write_archive(pages, archive_path).index()


def fetch_pages(
    spark: SparkSession, archive_path: str, where: str = "true"
) -> DataFrame:
    """Read pages from a web archive, filtering its index with a SQL predicate."""
    archive = Archive(spark, archive_path)
    return archive.read_pages(archive.index().filter(where))


def extract_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with its main text, using a model trained on ``html`` and ``main_text`` pairs."""
    return extract_main_text(pages, train_extraction_model(labelled_pages)).drop("html")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality metrics and a ``kept`` flag, using a model trained on ``quality`` labels."""
    return assess_quality(docs, train_quality_model(docs, labels))


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a toxicity score and prediction, using a model trained on binary ``toxic`` labels."""
    return score_toxicity(docs, train_toxicity_model(docs, labels), threshold)


def deduplicate(docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs, similarity)


def mix(
    docs: DataFrame,
    weights_file: str,
    budget_share: float = 1.0,
    most_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to a word budget, using a JSON file that maps each level's column to its weights, root first."""
    levels = [
        MixtureLevel(*level)
        for level in HadoopPath(docs.sparkSession, weights_file).read_json().items()
    ]
    return mix_sources(
        docs,
        Mixture(levels, None, budget_share, most_epochs),
        stages.word_count(),
        seed=seed,
    )


def encode(
    docs: DataFrame,
    model_file: str = "",
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Replace each text with distinct sampled sequences of SentencePiece ids."""
    return sample_segmentations(
        docs, Vocabulary(model_file), samples, alpha, seed
    ).drop("text")


def decode(rows: DataFrame, model_file: str = "") -> DataFrame:
    """Replace ``piece_ids`` with the decoded text."""
    return decode_pieces(rows, Vocabulary(model_file)).drop("piece_ids")


def shard(
    docs: DataFrame,
    shards: int,
    shards_path: str,
    stratum_column: str = "source",
    seed: int = 0,
) -> None:
    """Write equal-sized shards, stratified to match the distribution of the full table."""
    write_shards(assign_shards(docs, shards, stratum_column, seed=seed), shards_path)


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find each query's nearest neighbours by cosine similarity, probing enough partitions for the target recall."""
    index = build_index(vectors)
    return search(
        index, queries, count, calibrate_probes(index, queries, count, recall)
    )


JOBS = {
    "archive": Job(archive_pages),
    "fetch": Job(fetch_pages),
    "extract": Job(extract_texts),
    "quality": Job(classify_quality),
    "toxicity": Job(classify_toxicity),
    "deduplicate": Job(deduplicate),
    "cut-repeats": Job(remove_repeated_passages),
    "mix": Job(mix),
    "encode": Job(encode),
    "decode": Job(decode),
    "shard": Job(shard),
    "neighbours": Job(find_neighbours),
}
