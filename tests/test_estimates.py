"""Test approximate aggregates against exact results, and models against held-out outcomes."""

import math
import shutil
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from splitbook.definitions import get_definition_sql
from splitbook.plans.estimates.sketches import (
    approx_distinct_clients,
    estimate_fee_quantiles,
    find_frequent_clients,
)
from splitbook.plans.predictions.payments import (
    predict_days_to_payment,
    predict_late_payment,
)
from splitbook.plans.predictions.recruiters import (
    forecast_recruiter_sales,
    segment_recruiters,
)
from splitbook.sources.tables import read_table
from tests.support import assert_tables_equal, data_folder, run_sql


@pytest.fixture(params=["delivered", "hostile"])
def source(request, hostile):
    return hostile if request.param == "hostile" else data_folder("sf0.1")


def records(sql, source):
    return run_sql(sql, source).to_pylist()


def test_fee_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    fees_by_title = defaultdict(list)
    for invoice in records(get_definition_sql("invoice_register"), source):
        fees_by_title[invoice["position_title"]].append(invoice["invoice_amount"])
    rows = estimate_fee_quantiles(spark, source).collect()
    assert {row.position_title: row.invoice_count for row in rows} == {
        title: len(amounts) for title, amounts in fees_by_title.items()
    }
    for title, count, *estimates in rows:
        sorted_fees = sorted(fees_by_title[title])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            ranks = (
                rank for rank, fee in enumerate(sorted_fees, start=1) if fee == estimate
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, source, target):
    exact_counts = records(
        """
        SELECT
            year(form_timestamp) AS year, month(form_timestamp) AS month, count(*) AS submissions,
            count(DISTINCT client_name) AS clients, count(DISTINCT candidate_name) AS candidates
        FROM form_response WHERE form_timestamp IS NOT NULL GROUP BY ROLLUP (year, month)
        """,
        source,
    )
    rows = approx_distinct_clients(spark, source, target=target).collect()
    estimates = {(row.submission_year, row.submission_month): row for row in rows}
    assert len(rows) == len(exact_counts)
    for expected in exact_counts:
        row = estimates[expected["year"], expected["month"]]
        assert row.submissions == expected["submissions"]
        assert row.approx_clients == pytest.approx(expected["clients"], rel=0.05, abs=2)
        assert row.approx_candidates == pytest.approx(
            expected["candidates"], rel=0.05, abs=2
        )
    monthly_sketches = read_table(spark, target, "monthly_name_sketches")
    assert monthly_sketches.count() == sum(row.level == "month" for row in rows)


def test_frequent_clients_match_exact_counts(spark, source):
    names = (
        pq.read_table(f"{source}/form_response.parquet")["client_name"]
        .drop_null()
        .to_pylist()
    )
    assert sorted(find_frequent_clients(spark, source).collect()) == sorted(
        (name, count, len(names))
        for name, count in Counter(names).items()
        if count >= 0.005 * len(names)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_days_to_payment_model_beats_median_baseline(spark, scale):
    source = data_folder(scale)
    (baseline,) = records(
        f"""
        SELECT median(paid_on - inv_date) AS days FROM ({get_definition_sql("paid_invoices")})
        WHERE inv_date < DATE '2026-07-01' AND paid_on < DATE '2026-07-01'
        """,
        source,
    )
    paid = (
        predict_days_to_payment(spark, source).dropna(subset="actual_days").toPandas()
    )
    mae = (paid.predicted_days - paid.actual_days).abs().mean()
    assert mae <= 0.8 * (paid.actual_days - baseline["days"]).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_payment_model_meets_auc_threshold(spark, scale):
    scored = predict_late_payment(spark, data_folder(scale)).toPandas()
    late_count = scored.is_late.sum()
    on_time_count = (~scored.is_late).sum()
    rank_sum = scored.late_probability.rank()[scored.is_late].sum()
    roc_auc = (rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * on_time_count
    )
    assert roc_auc >= 0.7


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (predict_days_to_payment, "predicted_days"),
        (predict_late_payment, "late_probability"),
    ],
)
def test_receipts_after_cutoff_do_not_leak_into_model(
    spark, hostile, tmp_path, job, column
):
    pre_cutoff_dir = tmp_path / "earlier"
    pre_cutoff_dir.mkdir()
    shutil.copy(f"{hostile}/form_response.parquet", pre_cutoff_dir)
    receipts = pq.read_table(f"{hostile}/form_payment.parquet")
    pre_cutoff_receipts = receipts.filter(
        pc.field("payment_received_date") < datetime(2026, 7, 1)
    )
    pq.write_table(pre_cutoff_receipts, pre_cutoff_dir / "form_payment.parquet")

    full_result, pre_cutoff_result = (
        job(spark, path).select("source_order", column)
        for path in (hostile, str(pre_cutoff_dir))
    )
    assert_tables_equal(full_result, pre_cutoff_result)
    scores = [row[column] for row in full_result.collect()]
    assert scores and all(map(math.isfinite, scores))


def query_monthly_credits(source):
    return records(
        f"""
        SELECT recruiter_name, strftime(inv_date, '%Y-%m') AS month, sum(credited_amount) AS sales
        FROM ({get_definition_sql("running_totals_yearly_reset")}) WHERE inv_date IS NOT NULL GROUP BY ALL
        """,
        source,
    )


def test_every_recruiter_with_history_gets_six_forecasts(spark, source):
    sales = {
        (row["recruiter_name"], row["month"]): row["sales"]
        for row in query_monthly_credits(source)
    }
    recruiters = {name for name, month in sales if month < "2026-07"}
    months = [f"2026-{month:02}" for month in range(7, 13)]
    rows = forecast_recruiter_sales(spark, source).collect()
    actual = (
        (row.recruiter_name, f"{row.sales_month:%Y-%m}", row.actual_sales)
        for row in rows
    )
    assert Counter(actual) == Counter(
        (name, month, sales.get((name, month), 0))
        for name in recruiters
        for month in months
    )
    assert all(0 <= row.forecast_sales < math.inf for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sales_forecast_beats_mean_baseline(spark, scale):
    source = data_folder(scale)
    rows = forecast_recruiter_sales(spark, source).toPandas()
    monthly_credits = query_monthly_credits(source)
    h1_sales = (
        row["sales"]
        for row in monthly_credits
        if "2026-01" <= row["month"] <= "2026-06"
    )
    baseline = float(sum(h1_sales)) / len(rows)
    actual = rows.actual_sales.astype(float)
    assert (actual - rows.forecast_sales).abs().sum() <= 0.8 * (
        actual - baseline
    ).abs().sum()


def test_segments_report_role_mix_and_distance_to_centroid(spark, source):
    rows = segment_recruiters(spark, source).toPandas()
    mixes = rows.filter(like="_mix")
    roles = records(
        f"""
        SELECT recruiter_name, count(*) AS held, count(*) FILTER (role_number = 5) AS researched
        FROM ({get_definition_sql("submitted_roles")})
        WHERE is_latest AND is_active AND fee IS NOT NULL AND year(offer_signature_date) = 2026
        GROUP BY ALL
        """,
        source,
    )
    assert sorted(
        zip(rows.recruiter_name, rows.role_count, rows.researcher_mix)
    ) == sorted(
        (role["recruiter_name"], role["held"], role["researched"] / role["held"])
        for role in roles
    )
    assert sorted(rows.segment.unique()) == [0, 1, 2, 3, 4]
    assert np.allclose(mixes.sum(axis=1), 1)
    offsets = mixes - mixes.groupby(rows.segment).transform("mean")
    assert np.allclose(np.linalg.norm(offsets, axis=1), rows.center_distance)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_at_least_half_of_variance(spark, scale):
    rows = segment_recruiters(spark, data_folder(scale)).toPandas()
    mixes = rows.filter(like="_mix")
    assert (rows.center_distance**2).sum() <= 0.5 * (
        (mixes - mixes.mean()) ** 2
    ).to_numpy().sum()
