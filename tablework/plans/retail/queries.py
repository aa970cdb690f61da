"""Retail queries over the ``lineitem``, ``orders``, ``supplier``, ``nation`` and ``retail_workbooks`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.profiling import correlation_matrix
from tablework.plans.retail import customers
from tablework.plans.retail.order_lines import build_order_lines, import_workbooks
from tablework.session import scratch_folder
from tablework.sources.file_stores import TableStore
from tablework.sources.tables import load_table
from tablework.sources.versions import read_published


def customer_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each customer's total quantity, total spend and first country."""
    return customers.compute_customer_totals(_load_order_lines(spark, tables))


def customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Return each customer's cluster and discriminant coordinates."""
    return customers.segment_customers(_load_order_lines(spark, tables))


def feature_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of the customer segmentation features."""
    return correlation_matrix(customer_totals(spark, tables), customers.FEATURES)


def workbook_import(spark: SparkSession, tables: str) -> DataFrame:
    """Import order lines from every sheet of the sales workbooks, skipping corrupt files."""
    return _run_workbook_import(spark, tables, scratch_folder(spark, "workbook-import"))


def workbook_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the workbook import and return its report of per-sheet results and corrupt workbooks."""
    scratch_dir = scratch_folder(spark, "workbook-import")
    _run_workbook_import(spark, tables, scratch_dir)
    return read_published(spark, f"{scratch_dir}/report")


def workbook_customer_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the total quantity, total spend and first country of each customer in the sales workbooks."""
    return customers.compute_customer_totals(workbook_import(spark, tables))


def _run_workbook_import(
    spark: SparkSession, tables: str, output_dir: str
) -> DataFrame:
    workbooks = TableStore(load_table(spark, tables, "retail_workbooks"))
    return import_workbooks(workbooks, f"{output_dir}/lines", f"{output_dir}/report")


def _load_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    return build_order_lines(
        *[
            load_table(spark, tables, name)
            for name in ("lineitem", "orders", "supplier", "nation")
        ]
    )
