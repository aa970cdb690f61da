"""Train/test splits, folds and samples, derived from row keys so they are deterministic under any partitioning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import seeded_uniform
from tablework.operators.ordering import with_row_number

FOLDS = 5


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return a predicate that matches rows in the test split."""
    return F.col("split") == "test"


def random_split(
    key_cols: Sequence[str], seed: int, test_fraction: float = 0.2
) -> Column:
    """Randomly assign each key to ``train`` or ``test``, independently of other keys."""
    return F.when(
        seeded_uniform(seed, "split", *key_cols) < test_fraction, "test"
    ).otherwise("train")


def random_fold(key_cols: Sequence[str], seed: int, num_folds: int = FOLDS) -> Column:
    """Randomly assign each key a zero-based fold, independently of other keys and of the train/test split."""
    return F.floor(seeded_uniform(seed, "fold", *key_cols) * num_folds).cast("int")


def fold_by_id(id_col: str, num_folds: int = FOLDS) -> Column:
    """Assign folds by integer ID modulo ``num_folds``, so other tools can reproduce them."""
    return F.pmod(id_col, F.lit(num_folds)).cast("int")


def split_by_id(id_col: str) -> Column:
    """Assign IDs in fold 0 (one in five) to ``test`` and the rest to ``train``."""
    return F.when(fold_by_id(id_col) == 0, "test").otherwise("train")


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly. Each task keeps only its top ``sample_size`` rows."""
    return df.orderBy(seeded_uniform(seed, "sample", *key_cols), *key_cols).limit(
        sample_size
    )


def jitter(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniform random offset in [-1, 1) to reduce overplotting in a strip plot."""
    return seeded_uniform(seed, "jitter", *key_cols) * 2 - 1


def sample_held_out_groups(
    df: DataFrame, group_col: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``floor(fraction * n)`` of the ``n`` distinct groups, so no group spans both splits."""
    ranked_groups_df = with_row_number(
        df.select(group_col).distinct(),
        "draw",
        [seeded_uniform(seed, "group", group_col), group_col],
    )
    sample_size = int(Fraction(str(fraction)) * ranked_groups_df.count())
    return ranked_groups_df.filter(F.col("draw") <= sample_size).select(group_col)
