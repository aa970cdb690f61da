"""Pipeline stages that turn raw documents into token ids, using the standard corpus settings.

Each stage takes the Spark session, the previous stage's output and the tables directory. All stages except the last
preserve their input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.frames import text_or_empty
from tablework.llm.mixing import MixtureLevel, Mixture, mix_sources
from tablework.llm.near_duplicates.classes import drop_near_duplicates
from tablework.llm.pieces.encoding import sample_segmentations
from tablework.llm.pieces.vocabulary import Vocabulary
from tablework.llm.quality import QualityModel, assess_quality, train_quality_model
from tablework.llm.substrings import remove_repeated_passages
from tablework.llm.words import WORD_PATTERN
from tablework.session import repartition_small_scan
from tablework.sources.tables import load_table

# Sources for each curated domain. All other sources are classified as web.
DOMAIN_SOURCES = {
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}


def standard_mixture() -> Mixture:
    """Return a mixture with an 80% token budget, up to two epochs, upweighting curated domains and rarer languages."""
    curated = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    levels = [
        MixtureLevel(
            F.coalesce(*curated, F.lit("web")),
            {"web": 0.4, "news": 0.2, "books": 0.25, "science": 0.15},
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}, default=0.05
        ),
        MixtureLevel("source"),
    ]
    return Mixture(levels, budget_share=0.8, most_epochs=2)


def word_count() -> Column:
    """Count the words in ``text``. The standard mixture uses this as its token count."""
    return F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")


def quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in the ``tables`` directory."""
    return train_quality_model(
        load_table(spark, tables, "documents"), load_table(spark, tables, "labels")
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop rows that fail the quality filter, including null and empty texts. Duplicate rows get the same result."""
    assessed = assess_quality(
        repartition_small_scan(_pack_rows(docs)), quality_model(spark, tables)
    )
    return _unpack_rows(assessed.filter("kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` for modified texts, and drop rows with every word removed.

    Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeated_passages(_pack_rows(docs, "doc_id")).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars"))
        deduplicated = deduplicated.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_rows(deduplicated)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Resample to :func:`standard_mixture`, emitting each row zero to two times. Texts without words are dropped."""
    return _unpack_rows(
        mix_sources(
            _pack_rows(docs, "doc_id", "lang", "source"),
            standard_mixture(),
            word_count(),
        )
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Return ``doc_id`` with two sampled segmentations per row. Null or empty text yields one empty segmentation."""
    return sample_segmentations(
        repartition_small_scan(docs.select("doc_id", "text")), Vocabulary()
    ).drop("text")


def _pack_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select ``text`` and ``input_columns``, nesting the rest in ``row`` to avoid collisions with output columns."""
    return docs.select(
        "text", *input_columns, F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )
