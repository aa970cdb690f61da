"""Label, ordinal and one-hot encoding of categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.operators.ordering import with_row_number
from tablework.session import materialize_as_table
from tablework.sources.tables import create_local_dataframe

CATEGORY_SCHEMA = "column_name string, category string"

MAX_INLINE_CATEGORIES = 256
MAX_INDICATORS = 10_000


def get_distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot string columns to one ``(column_name, category)`` row per non-null value, without deduplicating."""
    return df.unpivot([], list(columns), "column_name", "category").dropna()


def encode_ordinal(value: Column | str, order: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``order``, or null if the value is null or not listed."""
    categories = F.array(*map(F.lit, order)).cast("array<string>")
    codes = F.array(*map(F.lit, range(len(order)))).cast("array<int>")
    return F.try_element_at(F.map_from_arrays(categories, codes), value)


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes the distinct values of string columns as 0, 1, 2 ... in code point order.

    Small mappings are inlined in the expression. Large ones are stored in a lookup table and joined.
    """

    columns: tuple[str, ...]
    table: DataFrame
    inline: dict[str, list[str]] | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        inline_limit: int = MAX_INLINE_CATEGORIES,
    ) -> Self:
        return cls.of(
            get_distinct_categories(df, columns).distinct(), columns, inline_limit
        )

    @classmethod
    def of(
        cls,
        categories_df: DataFrame,
        columns: Sequence[str],
        inline_limit: int = MAX_INLINE_CATEGORIES,
    ) -> Self:
        """Build an encoder from a DataFrame of distinct ``(column_name, category)`` rows."""
        category_rows = categories_df.limit(inline_limit + 1).collect()
        if len(category_rows) <= inline_limit:
            table = create_local_dataframe(
                categories_df.sparkSession, category_rows, CATEGORY_SCHEMA
            ).coalesce(1)
            return cls(
                tuple(columns),
                table,
                _group_categories_by_column(category_rows, columns),
            )
        codes_df = with_row_number(
            categories_df, "code", ["category"], by=["column_name"], start=0
        )
        return cls(tuple(columns), materialize_as_table(codes_df, "label-codes"), None)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their label codes. Null and unseen values become null."""
        if self.inline is not None:
            return df.withColumns(
                {
                    name: encode_ordinal(name, order)
                    for name, order in self.inline.items()
                }
            )
        encoded_df = df
        for name in self.columns:
            codes_df = self.table.filter(F.col("column_name") == name).select(
                F.col("category").alias(name), F.col("code").cast("int").alias("_code")
            )
            encoded_df = (
                encoded_df.join(codes_df, name, "left")
                .withColumn(name, F.col("_code"))
                .select(df.columns)
            )
        return encoded_df


def encode_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a label encoder on the string columns and apply it to the same DataFrame."""
    return LabelEncoder.fit(df, columns).apply(df)


def one_hot_indicators(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_INDICATORS
) -> dict[str, Column]:
    """Return a 0/1 column named ``COLUMN_VALUE`` per category, dropping each column's first category in sort order."""
    category_rows = (
        get_distinct_categories(df, columns).distinct().limit(limit + 1).collect()
    )
    if len(category_rows) > limit:
        raise ValueError(
            f"{list(columns)} have over {limit} distinct values, too many for one indicator each."
        )
    return {
        f"{name}_{value}": (F.col(name) == value).cast("double")
        for name, values in _group_categories_by_column(category_rows, columns).items()
        for value in values[1:]
    }


def _group_categories_by_column(
    category_rows: list, columns: Sequence[str]
) -> dict[str, list[str]]:
    return {
        name: sorted(category for column, category in category_rows if column == name)
        for name in columns
    }
