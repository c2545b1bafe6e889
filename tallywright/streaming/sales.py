"""Streaming load of sale lines into the sales fact table and its monthly margins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallywright.functions.money import money_sum
from tallywright.session import cut_lineage
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.streaming.runner import FILES_PER_BATCH, run_stream
from tallywright.warehouse.facts import build_sales_fact_rows, join_sale_lines
from tallywright.warehouse.staging import fill_computed_columns

REJECT_REASON_SQL = "CASE WHEN sale_date IS NULL THEN 'no header' WHEN standard_cost IS NULL THEN 'unknown product' END"


def stream_sales_margin(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming sale line once to the sales fact table, and maintain margins per product and month.

    A late-arriving line updates the month of its sale. Lines with no matching header or product go to 'unmatched_lines'.
    All three tables are committed atomically. Returns the margins table.
    """
    journal = JournalStore(spark, store_dir, "sales_stream")

    def apply_sale_lines(batch_df: DataFrame) -> None:
        # Reopen the tables for each batch so that a long-running stream sees newly arrived headers.
        tables = Tables(spark, source_dir)
        joined_df = join_sale_lines(
            fill_computed_columns(batch_df, "stg_sale_lines"),
            tables,
            "left",
            increment=True,
        )
        joined_df = cut_lineage(joined_df).withColumn("reason", expr(REJECT_REASON_SQL))
        fact_df = build_sales_fact_rows(joined_df.where("reason IS NULL"))
        journal.append("fact_sales", fact_df)
        journal.append(
            "unmatched_lines",
            joined_df.where("reason IS NOT NULL").select(*batch_df.columns, "reason"),
        )

        margins_df = fact_df.selectExpr(
            "product_id",
            "year(date) AS year",
            "month(date) AS month",
            "1L AS line_count",
            "quantity AS units",
            "subtotal AS revenue",
            "gross_margin",
        )
        if journal.holds("margins"):
            margins_df = margins_df.unionByName(journal.read("margins"))
        journal.replace("margins", _aggregate_months(margins_df))

    run_stream(
        Tables(spark, source_dir).stream("sale_detail", files_per_batch),
        journal,
        apply_sale_lines,
        every,
    )
    return journal.read("margins")


def _aggregate_months(df: DataFrame) -> DataFrame:
    return df.groupBy("product_id", "year", "month").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum("gross_margin").alias("gross_margin"),
    )
