"""Test approximate aggregates against exact results, and models against held-out months."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tallywright import estimates
from tallywright.estimates.demand import forecast_market
from tests.awkward import generate_edge_case_tables
from tests.building import CREDIT, write_tables
from tests.comparing import assert_tables_equal, run_sql
from tests.running import rows

SALES_JOIN_SQL = (
    "sale_detail JOIN sale_header USING (sale_id) JOIN product USING (product_id)"
)


@pytest.fixture(params=["sample", "awkward"])
def source(request, samples, awkward) -> str:
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def exact(sql: str, source: str, keys: int) -> dict[tuple, tuple]:
    records = [tuple(row.values()) for row in run_sql(sql, source).to_pylist()]
    return {row[:keys]: row[keys:] for row in records}


def test_distinct_counts_are_close_and_revenue_is_exact(spark, source):
    expected = exact(
        f"""SELECT product_id, period_key, sum(coalesce(subtotal, quantity * unit_price)) AS revenue,
                   count(DISTINCT sale_id) AS sales, count(DISTINCT customer_id) AS buyers
            FROM (SELECT *, unnest(['all', strftime(sale_date, '%Y'), strftime(sale_date, '%Y-%m')]) AS period_key
                  FROM {SALES_JOIN_SQL})
            GROUP BY ALL""",
        source,
        keys=2,
    )
    estimated = rows(estimates.approx_average_ticket(spark, source))
    assert len(estimated) == len(expected)
    for product_id, period, revenue, sales, buyers, ticket in estimated:
        true_revenue, true_sales, true_buyers = expected[product_id, period]
        assert revenue == true_revenue and ticket == pytest.approx(
            float(revenue) / sales
        )
        assert (sales, buyers) == pytest.approx(
            (true_sales, true_buyers), rel=0.05, abs=2
        )


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, source):
    groups = exact(
        """SELECT year(sale_date) AS y, month(sale_date) AS m, sale_type_id, list(total ORDER BY total) AS totals
           FROM sale_header GROUP BY ALL""",
        source,
        keys=3,
    )
    estimated = rows(estimates.approx_ticket_quantiles(spark, source))
    assert len(estimated) == len(groups)
    for year, month, sale_type, count, *quantiles in estimated:
        (totals,) = groups[year, month, sale_type]
        assert count == len(totals)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            assert bisect_left(totals, value) <= (probability + 0.005) * count
            assert bisect_right(totals, value) >= (probability - 0.005) * count


def test_market_forecast_applies_seasonality_and_growth_rate():
    units = {month: (10 + month % 12) * 1.5 ** (month // 12) for month in range(24)}
    assert forecast_market(units, first=24, horizon=2) == pytest.approx(
        {24: 22.5, 25: 24.75}
    )
    assert forecast_market({22: 4.0, 23: 8.0}, first=24, horizon=1) == {24: 6.0}


def test_forecast_beats_baseline_on_holdout_months(spark, samples, store):
    forecasts = estimates.seasonal_demand_forecast(
        spark, str(samples / "sf0.1"), store
    ).toPandas()
    model_error = (forecasts.forecast_units - forecasts.actual_units).abs().sum()
    baseline_error = (forecasts.baseline_units - forecasts.actual_units).abs().sum()
    assert model_error < 0.75 * baseline_error
    (reported,) = rows(spark.read.parquet(f"{store}/models/demand_errors.parquet"))
    assert reported == pytest.approx((len(forecasts), model_error, baseline_error))
    assert spark.read.parquet(
        f"{store}/models/demand_products.parquet"
    ).count() * 5 == len(forecasts)


def test_forecasts_are_valid_and_do_not_leak_future_sales(spark, awkward, tmp_path):
    demand = exact(
        f"SELECT product_id, year(sale_date) AS y, month(sale_date) AS m, sum(quantity) FROM {SALES_JOIN_SQL} GROUP BY ALL",
        awkward,
        keys=3,
    )
    forecasts_df = estimates.seasonal_demand_forecast(spark, awkward)
    assert forecasts_df.count() == 5 * len(
        {product for product, year, _ in demand if year < 2026}
    )
    for product_id, month, actual, baseline, forecast in rows(forecasts_df):
        assert (actual,) == demand.get((product_id, 2026, month), (0,))
        assert baseline == pytest.approx(
            1.2 * int(*demand.get((product_id, 2025, month), (0,)))
        )
        assert math.isfinite(forecast) and forecast >= 0

    tables = generate_edge_case_tables(seed=1)
    tables["sale_header"] = [
        sale for sale in tables["sale_header"] if sale["sale_date"] < "2026"
    ]
    history_only_df = estimates.seasonal_demand_forecast(
        spark, write_tables(tmp_path, **tables)
    )
    assert_tables_equal(
        history_only_df.drop("actual_units"), forecasts_df.drop("actual_units")
    )


def test_risk_model_meets_holdout_auc_threshold_and_reports_auc(spark, samples, store):
    scored = estimates.late_payment_risk(
        spark, str(samples / "sf0.1"), store
    ).toPandas()
    num_late = scored.overdue.sum()
    num_on_time = (~scored.overdue).sum()
    auc = (scored.risk.rank()[scored.overdue].sum() - num_late * (num_late + 1) / 2) / (
        num_late * num_on_time
    )
    assert auc > 0.66
    ((reported,),) = rows(
        spark.read.parquet(f"{store}/models/late_payment_quality.parquet"),
        "area_under_roc",
    )
    assert reported == pytest.approx(auc, abs=0.001)
    assert (
        LogisticRegressionModel.load(f"{store}/models/late_payment_model").coefficients[
            0
        ]
        > 0
    )


def test_labels_are_correct_and_risk_does_not_leak_future_payments(
    spark, awkward, tmp_path
):
    labels = run_sql(
        """SELECT sale_id, customer_id, total > (
               SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM cash_movement)
               WHERE ref_table = 'receivable' AND ref_id = sale_id AND amount > 0
                 AND make_timestamp(epoch_us(moved_at))::DATE <= sale_date + 30) AS overdue
           FROM sale_header JOIN master_entry ON master_id = sale_type_id
           WHERE entity = 'sale_type' AND entry_name = 'Credit' AND total > 0 AND sale_date >= '2026-01-01'""",
        awkward,
    )
    assert_tables_equal(
        estimates.late_payment_risk(spark, awkward, score_until="2030-01-01").drop(
            "risk"
        ),
        labels,
    )

    tables = generate_edge_case_tables(seed=1)
    cutoff_date = "2026-03-01"
    tables["cash_movement"] = [
        row for row in tables["cash_movement"] if row["moved_at"] < cutoff_date
    ]
    full_data_df, history_only_df = (
        estimates.late_payment_risk(spark, source, score_until=cutoff_date).select(
            "sale_id", "risk"
        )
        for source in (awkward, write_tables(tmp_path, **tables))
    )
    assert not full_data_df.isEmpty()
    assert_tables_equal(history_only_df, full_data_df)


def test_risk_defaults_to_one_half_without_sales_history(spark, business):
    source = business(sale_header=[dict(sale_type_id=CREDIT, total=10)])
    assert rows(estimates.late_payment_risk(spark, source)) == [(1, 1, True, 0.5)]


@pytest.mark.parametrize("name", estimates.__all__)
def test_returns_no_rows_without_sales(spark, business, name):
    assert getattr(estimates, name)(spark, business()).isEmpty()
