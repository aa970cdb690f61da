"""Replay a stored table as a stream to backfill or rebuild a streaming job's tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.sources.filesystem import HadoopPath


def replay(df: DataFrame, landing_path: str, batches: int = 3) -> DataFrame:
    """Write ``df`` to a new landing folder and return a stream that reads it in ``batches`` micro-batches.

    Rows are partitioned by a hash of their position, without a shuffle. Adjacent rows and duplicates
    can therefore arrive out of order and in different micro-batches, as they might in a live feed.
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(batches))
    df.withColumn("part", bucket).write.partitionBy("part").parquet(landing_path)
    files_per_batch = max(
        1,
        math.ceil(
            HadoopPath(spark, landing_path).count_matches("*/*.parquet") / batches
        ),
    )
    return (
        spark.readStream.schema(df.schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(landing_path)
    )
