"""Reconcile the material and cash ledgers against their source documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallywright.defaults import CASH_SALE_TYPE
from tallywright.functions.money import to_money, money_or_zero
from tallywright.operators.joins import join_lookup, union_all
from tallywright.sources.tables import Tables, open_tables
from tallywright.warehouse.staging import staged

FINDING_SQL = """CASE WHEN documents = 0 THEN 'no_document' WHEN posted = expected THEN NULL
                  WHEN postings = 0 THEN 'unposted' ELSE 'differs' END"""


def reconcile_ledger_postings(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Find purchases, cash sales and expenses with missing or mismatched postings, and postings with no document.

    Purchases are posted to the material ledger, and the rest to the cash ledger, whose rows are deduplicated. Postings
    are matched to documents on ``ref_table`` and ``ref_id``, regardless of date, flow or type. The ``finding`` is
    'unposted', 'differs' or 'no_document'; postings with a null id are grouped into one row per subject.
    An empty result means the check passed.
    """
    tables = open_tables(spark, source)
    # Union and aggregate instead of joining, so hot keys are partially aggregated before the shuffle.
    return (
        union_all([*_select_documents(tables), *_select_postings(tables)])
        .groupBy("subject", "document_id")
        .agg(
            count("is_document").alias("documents"),
            to_money(F.max("worth")).alias("expected"),
            expr("count_if(is_document IS NULL) AS postings"),
            money_or_zero(F.sum("value")).alias("posted"),
        )
        .selectExpr(
            "subject",
            "document_id",
            f"{FINDING_SQL} AS finding",
            "expected",
            "postings",
            "posted",
        )
        .where("finding IS NOT NULL")
    )


def _select_documents(tables: Tables) -> list[DataFrame]:
    cash_sale_type_df = tables.members("sale_type", "entry_name").where(
        col("entry_name") == CASH_SALE_TYPE
    )
    subjects = {
        "purchase": (staged(tables, "stg_purchases"), "purchase_id", "total"),
        "sale": (
            join_lookup(
                tables.read("sale_header"),
                cash_sale_type_df,
                "sale_type_id",
                "left_semi",
            ),
            "sale_id",
            "total",
        ),
        "expense": (tables.read("expense"), "expense_id", "amount"),
    }
    return [
        df.selectExpr(
            f"'{subject}' AS subject",
            f"{id_column} AS document_id",
            f"{amount_column} AS worth",
            "true AS is_document",
        )
        for subject, (df, id_column, amount_column) in subjects.items()
    ]


def _select_postings(tables: Tables) -> list[DataFrame]:
    key_exprs = "ref_table AS subject", "ref_id AS document_id"
    material_df = tables.read("material_movement").where("ref_table = 'purchase'")
    cash_df = tables.read("cash_movement").where("ref_table IN ('sale', 'expense')")
    return [
        material_df.selectExpr(*key_exprs, "total_value AS value"),
        cash_df.selectExpr("cash_id", *key_exprs, "amount AS value")
        .distinct()
        .drop("cash_id"),
    ]
