"""CSV report exports that read back to the same rows.

Text may hold commas, quotes, tabs, newlines and edge spaces, and NULL must
stay apart from the empty string, so the writer quotes where needed, keeps
whitespace, writes NULL as an empty field and the empty string as ``""``.
The reader uses the matching options and the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.plans.funnels import SUPPLY_CONVERSION_SQL, supply_conversion
from haulbook.plans.reports import PLANS_BY_SOURCE_SQL, plans_by_source
from haulbook.operators.ranking import global_row_number
from haulbook.session import shared_work_dir
from haulbook.sources.tables import Tables

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A marker that never occurs, so only an unquoted empty field reads as NULL
    # while a quoted empty field reads as the empty string.
    "nullValue": "\u0001",
    "mode": "FAILFAST",
}


def write_csv_report(report: DataFrame, path: str) -> None:
    """Write a (small, aggregated) report as a single CSV file with a header under ``path``."""
    report.coalesce(1).write.options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by ``write_csv_report`` back under its schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report and return it as read back from the file."""
    write_csv_report(report, path)
    return read_csv_report(report.sparkSession, path, report.schema)


def plans_by_source_export(plans: DataFrame) -> DataFrame:
    """The numbered plans-per-source report in export layout: rank_no, source, count."""
    return plans_by_source(plans).select("rank_no", "source", F.col("plans").alias("count"))


def supply_report_export(plans, addresses, logs, jobs) -> DataFrame:
    """The supply conversion report numbered by origin state, then interstate false, true, NULL."""
    report = supply_conversion(plans, addresses, logs, jobs)
    ranked = global_row_number(
        report, [F.col("origin_state").asc_nulls_last(), F.col("interstate").asc_nulls_last()]
    )
    return ranked.select("rank_no", *report.columns)


def run_export_plans_by_source_csv(spark: SparkSession, root: str) -> DataFrame:
    path = shared_work_dir(spark, "plans_by_source_csv")
    return export_report(plans_by_source_export(Tables(spark, root).move_plans), path)


def run_export_supply_report_csv(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = shared_work_dir(spark, "supply_report_csv")
    return export_report(
        supply_report_export(t.move_plans, t.addresses, t.estimate_logs, t.jobs), path
    )


EXPORT_PLANS_BY_SOURCE_CSV_SQL = f"""
SELECT rank_no, source, plans AS count FROM ({PLANS_BY_SOURCE_SQL}) r
"""

EXPORT_SUPPLY_REPORT_CSV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY origin_state ASC NULLS LAST, interstate ASC NULLS LAST) AS INTEGER)
         AS rank_no, *
FROM ({SUPPLY_CONVERSION_SQL}) r
"""
