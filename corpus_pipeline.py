"""Corpus pipeline from raw documents to sampled token ids: quality filtering, deduplication, mixing, tokenization."""

from pyspark.sql import DataFrame, SparkSession

from tablework.llm import stages
from tablework.llm.frames import materialize
from tablework.sources.tables import load_table

STAGES = [
    ("quality_rules", stages.filter_by_quality),
    ("near_duplicates", stages.remove_near_duplicates),
    ("repeated_passages", stages.strip_repeated_passages),
    ("source_mixture", stages.mix_to_target_weights),
    ("sentence_pieces", stages.encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``, materializing each output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
