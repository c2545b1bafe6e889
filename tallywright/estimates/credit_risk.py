"""Predict the probability that a credit sale becomes overdue from the customer's payment history."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit

from tallywright.functions.dates import DateLike, date_literal
from tallywright.ledgers.receivables import get_all_payments, get_all_receivables
from tallywright.operators.joins import join_lookup, union_all
from tallywright.session import cut_lineage, create_small_df
from tallywright.sources.folder import TableFolder
from tallywright.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)

INPUT_COLUMNS = ("late_before", "prompt_before", "size_band")

# Features: smoothed log odds of past late payments, a no-history indicator, and the sale's size bucket.
FEATURES_EXPR = """array(ln((late_before + 1) / (prompt_before + 1)),
                    IF(late_before + prompt_before = 0, 1D, 0D),
                    double(size_band))"""

RISK_BINS = 10_000


def get_payment_outcomes(tables: Tables) -> DataFrame:
    """Return each receivable with an ``overdue`` flag, true if it was not paid in full by its due date."""
    receivables = get_all_receivables(tables).select(
        "sale_id", "customer_id", "issue_date", "due_date", "amount"
    )
    payments = (
        get_all_payments(tables)
        .groupBy("sale_id", "paid_on")
        .agg(F.sum("amount").alias("paid"))
    )
    return (
        receivables.join(payments, "sale_id", "left")
        .groupBy(*receivables.columns)
        .agg(expr("sum(IF(paid_on <= due_date, paid, 0)) < amount AS overdue"))
    )


def with_payment_history(outcomes: DataFrame) -> DataFrame:
    """Add the model's ``INPUT_COLUMNS``, using only history known on the day before each sale to avoid leakage.

    An earlier sale counts from the day after its due date. History is aggregated per customer and day, so even
    the largest customer's window partition has at most one row per calendar day.
    """
    events = outcomes.selectExpr(
        "customer_id",
        "stack(2, issue_date, NULL, date_add(due_date, 1), overdue) AS (issue_date, was_late)",
    )
    running_window = Window.partitionBy("customer_id").orderBy("issue_date")
    history = events.groupBy("customer_id", "issue_date").agg(
        F.sum(count_if("was_late")).over(running_window).alias("late_before"),
        F.sum(count_if(~col("was_late"))).over(running_window).alias("prompt_before"),
    )
    with_size_band = outcomes.withColumn("size_band", expr("floor(log2(amount))"))
    return join_lookup(with_size_band, history, ["customer_id", "issue_date"])


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(expr(FEATURES_EXPR)))


def fit_risk_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression. Identical examples become one weighted row, so iterations scan a small table."""
    weighted = examples.groupBy(*INPUT_COLUMNS, "overdue").count()
    # Add one neutral example per class so the fit is defined when the training data is single-class or empty.
    neutral_rows = [(0, 0, 0, outcome, 1) for outcome in (True, False)]
    prior = create_small_df(
        examples.sparkSession, neutral_rows, weighted.schema.toNullable().toDDL()
    )
    training = _with_features(cut_lineage(union_all([weighted, prior]))).withColumn(
        "label", expr("double(overdue)")
    )
    return LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(training)


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC from binned ``risk`` scores. Return None unless there are both overdue and on-time sales."""
    bins = scored.groupBy(floor(col("risk") * RISK_BINS)).agg(
        count_if("overdue"), count_if(~col("overdue"))
    )
    concordant_pairs = total_late = total_on_time = 0
    for _, late_count, on_time_count in sorted(bins.collect()):
        concordant_pairs += late_count * (total_on_time + on_time_count / 2)
        total_late += late_count
        total_on_time += on_time_count
    return (
        concordant_pairs / (total_late * total_on_time)
        if total_late and total_on_time
        else None
    )


def late_payment_risk(
    spark: SparkSession,
    source: str | Tables,
    store_dir: str | None = None,
    score_from: DateLike = "2026-01-01",
    score_until: DateLike = "2026-04-30",
) -> DataFrame:
    """Score each credit sale in a period with its ``risk`` of becoming overdue, alongside the actual outcome.

    The model is trained on receivables due before the period, whose outcomes were known by then. It is saved to
    the store's 'models' layer, with its evaluation metrics on the scored sales in 'late_payment_quality'.
    """
    sales = cut_lineage(
        with_payment_history(
            cut_lineage(get_payment_outcomes(open_tables(spark, source)))
        )
    )
    model = fit_risk_model(sales.where(col("due_date") < date_literal(score_from)))

    period_sales = sales.where(
        col("issue_date").between(date_literal(score_from), date_literal(score_until))
    )
    risk = vector_to_array(col("probability"))[1].alias("risk")
    scored = model.transform(_with_features(period_sales)).select(
        "sale_id", "customer_id", "overdue", risk
    )
    metrics = scored.select(
        count("*").alias("sales"),
        expr("avg(int(overdue)) AS overdue_rate"),
        expr("avg(pow(risk - int(overdue), 2)) AS brier_score"),
        lit(area_under_roc(scored)).cast("double").alias("area_under_roc"),
    )
    model_store = TableFolder(spark, store_dir, "models")
    log.info(
        "Late payment model: %s",
        model_store.replace("late_payment_quality", metrics).first().asDict(),
    )
    model.write().overwrite().save(f"{model_store.root}/late_payment_model")
    return scored
