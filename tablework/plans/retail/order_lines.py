"""Normalise order lines from workbooks or a star schema to the columns the customer jobs expect."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.sources.file_stores import FileStore
from tablework.sources.versions import publish_parquet
from tablework.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)

# Maps each sales workbook header to its target column name and data type.
WORKBOOK_COLUMNS = {
    "InvoiceNo": ("order_id", "string"),
    "StockCode": ("stock_code", "string"),
    "Description": ("description", "string"),
    "Quantity": ("quantity", "double"),
    "InvoiceDate": ("ordered_at", "timestamp_ntz"),
    "UnitPrice": ("unit_price", "double"),
    "CustomerID": ("customer_id", "bigint"),
    "Country": ("country", "string"),
}


def import_workbooks(
    workbooks: FileStore, lines_path: str, report_path: str
) -> DataFrame:
    """Import every sheet of the sales workbooks into a typed order lines table, adding each line's total price.

    ``line_no`` is the row number in the sheet. The report at ``report_path`` lists the corrupt files and each
    sheet's row count and missing headers.
    """
    schema = ", ".join(
        f"{header} {data_type}" for header, (_, data_type) in WORKBOOK_COLUMNS.items()
    )
    rows, report = read_workbooks(workbooks, schema)
    is_corrupt = F.col("status") == "damaged"
    has_missing_headers = F.size("missing_headings") > 0
    error_counts = (
        publish_parquet(report, report_path)
        .agg(F.count_if(is_corrupt), F.count_if(has_missing_headers))
        .first()
    )
    log.info(
        "%d workbooks are damaged and %d sheets lack headings; see %s.",
        *error_counts,
        report_path,
    )
    lines = rows.toDF(
        "file_path",
        "sheet_no",
        "line_no",
        *[name for name, _ in WORKBOOK_COLUMNS.values()],
    )
    return publish_parquet(
        lines.withColumn("total_price", F.col("quantity") * F.col("unit_price")),
        lines_path,
    )


def build_order_lines(
    lineitem: DataFrame, orders: DataFrame, supplier: DataFrame, nation: DataFrame
) -> DataFrame:
    """Join the star schema tables into order lines, taking each line's country from its supplier."""
    supplier_countries = supplier.join(
        nation, F.col("s_nationkey") == F.col("n_nationkey")
    )
    return (
        lineitem.join(supplier_countries, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(
            F.col("l_orderkey").alias("order_id"),
            F.col("l_linenumber").alias("line_no"),
            F.col("l_quantity").alias("quantity"),
            F.col("o_orderdate").alias("ordered_at"),
            F.col("o_custkey").alias("customer_id"),
            F.col("n_name").alias("country"),
            F.col("l_extendedprice").alias("total_price"),
        )
    )
