"""Model tests covering holdout accuracy, data leakage and edge cases."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from ordermart.definitions import expand_sql_references
from ordermart.models.classifiers import (
    account_category_model,
    cancellation_risk,
    with_probability,
)
from ordermart.models.forecast import daily_lines_forecast, forecast_counts
from ordermart.models.segments import SHARE_COLUMNS, agent_segments
from ordermart.period import Period
from tests.sql_check import assert_matches_sql, connect
from tests.tables import read_rows, write_sources


def run_reference_sql(location, sql):
    with connect(location) as connection:
        return connection.execute(expand_sql_references(sql)).fetchall()


def area_under_curve(labels, scores):
    positives = int(labels.sum())
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellation_risk_meets_holdout_auc_and_calibration_thresholds(
    spark, data_dir, scale
):
    lines = cancellation_risk(spark, f"{data_dir}/{scale}").toPandas()
    assert lines.risk.between(0, 1).all()
    assert area_under_curve(lines.cancelled, lines.risk) >= 0.65
    assert abs(lines.risk.mean() - lines.cancelled.mean()) <= 0.02


def test_cancellation_risk_has_no_label_leakage(spark, rough, tmp_path):
    result = cancellation_risk(spark, rough)
    labels_sql = """SELECT order_line_id,
                    ((upper(status_code) = 'CNCLED' AND status_changed > created) IS TRUE)::BIGINT
                        AS cancelled
                FROM $live_lines WHERE created >= '2024-03-01'"""
    assert_matches_sql(result.drop("risk"), expand_sql_references(labels_sql), rough)

    lines = read_rows(rough, "order_line")
    for line in lines:
        if line["created"] and line["created"] >= datetime(2024, 3, 1):
            line.update(status_code="CNCLED", status_changed=datetime(2025, 1, 1))
    relabelled = cancellation_risk(spark, write_sources(tmp_path, order_line=lines))
    risks = dict(result.drop("cancelled").collect())
    assert dict(relabelled.drop("cancelled").collect()) == pytest.approx(
        risks, abs=1e-9
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], 0.5), ([("a", 0), ("b", 0)], 0.25), ([(None, 1)] * 3, 0.8)],
)
def test_probability_falls_back_to_smoothed_rate_when_a_class_is_missing(
    spark, examples, expected
):
    test_df = spark.createDataFrame([("a",), (None,)], "code string")
    train_df = spark.createDataFrame(examples, "code string, outcome bigint")
    predictions = with_probability(
        test_df, train_df, ["code"], "outcome", into="chance"
    ).collect()
    assert [row.chance for row in predictions] == [expected] * 2


def test_null_and_unseen_codes_get_average_probability(spark):
    examples = (
        [("good", 0)] * 90 + [("good", 1)] * 10 + [("bad", 0)] * 10 + [("bad", 1)] * 90
    )
    train_df = spark.createDataFrame(examples, "code string, outcome bigint")
    test_df = spark.createDataFrame(
        [("good",), ("bad",), ("new",), (None,)], "code string"
    )
    probabilities = dict(
        with_probability(
            test_df, train_df, ["code"], "outcome", into="chance"
        ).collect()
    )
    assert probabilities["good"] < 0.25 and probabilities["bad"] > 0.75
    assert probabilities["new"] == probabilities[None] == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_account_category_model_meets_holdout_auc_threshold(spark, data_dir, scale):
    accounts = account_category_model(spark, f"{data_dir}/{scale}").toPandas()
    assert accounts.probability.between(0, 1).all()
    labelled = accounts.dropna()
    assert area_under_curve(labelled.residential, labelled.probability) >= 0.78


def test_account_category_model_scores_all_accounts_outside_training_set(spark, rough):
    labels_sql = """SELECT billing_account_id,
                       max((upper(back.account_category) = 'RESIDENTIAL')::BIGINT) AS residential
                FROM $live_accounts
                LEFT JOIN (FROM customer_account WHERE office = 'FRONT') front
                    USING (account_number)
                LEFT JOIN (FROM customer_account WHERE office = 'BACK') back
                    ON back.front_src_system_id = front.src_system_id
                GROUP BY billing_account_id, created
                HAVING residential IS NULL OR (created < '2023-01-01') IS NOT TRUE"""
    result = account_category_model(spark, rough).where("probability BETWEEN 0 AND 1")
    assert_matches_sql(
        result.drop("probability"), expand_sql_references(labels_sql), rough
    )


def test_forecast_outperforms_product_mean_baseline(spark, data_dir):
    location = f"{data_dir}/sf0.1"
    lines_sql = "(SELECT DISTINCT product_sk, ol_created::DATE AS day, order_line_id FROM $base_lines)"
    means_sql = f"SELECT product_sk, count(*) / 77 FROM {lines_sql} WHERE day < '2024-03-18' GROUP BY 1"
    actuals_sql = f"""SELECT product_sk, day AS forecast_date, count(order_line_id) AS actual_lines
                  FROM (SELECT product_sk, DATE '2024-03-18' + unnest(range(14))::INT AS day
                        FROM ({means_sql}))
                  LEFT JOIN {lines_sql} USING (product_sk, day) GROUP BY ALL"""
    result = daily_lines_forecast(spark, location)
    assert_matches_sql(
        result.drop("forecast_lines"), expand_sql_references(actuals_sql), location
    )

    forecast = result.toPandas()
    assert (
        np.isfinite(forecast.forecast_lines).all()
        and (forecast.forecast_lines >= 0).all()
    )
    baseline = forecast.product_sk.map(dict(run_reference_sql(location, means_sql)))
    squared_error = ((forecast.forecast_lines - forecast.actual_lines) ** 2).sum()
    assert squared_error <= 0.7 * ((baseline - forecast.actual_lines) ** 2).sum()


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    monday = date(2024, 1, 1)
    weekly_pattern = [40, 20, 20, 20, 30, 10, 0]
    rows = [
        (1, monday + timedelta(n), weekly_pattern[n % 7])
        for n in range(28)
        if weekly_pattern[n % 7]
    ]
    rows += [(1, monday + timedelta(30), 9_000), (2, monday + timedelta(30), 5)]
    forecast = forecast_counts(
        spark.createDataFrame(rows, "product_sk bigint, day date, lines bigint"),
        training=Period.of_days(monday, monday + timedelta(27)),
        horizon=Period.of_days(monday + timedelta(28), monday + timedelta(34)),
    )
    assert [row.forecast_lines for row in sorted(forecast.collect())] == pytest.approx(
        weekly_pattern
    )


def test_segments_explain_most_variance_between_agents(spark, data_dir):
    agents = agent_segments(spark, f"{data_dir}/sf0.1").toPandas()
    assert set(agents.segment_no) == {1, 2, 3, 4}
    residuals = agents[SHARE_COLUMNS] - agents.groupby("segment_no")[
        SHARE_COLUMNS
    ].transform("mean")
    assert np.allclose(agents.distance, np.linalg.norm(residuals, axis=1))
    total_sum_of_squares = (
        ((agents[SHARE_COLUMNS] - agents[SHARE_COLUMNS].mean()) ** 2).to_numpy().sum()
    )
    assert (agents.distance**2).sum() <= 0.1 * total_sum_of_squares


def test_segment_shares_count_each_line_once(spark, rough):
    shares_sql = ", ".join(
        f"count(*) FILTER (lower(bol_action_type) || '_share' = '{name}') / count(*) AS {name}"
        for name in SHARE_COLUMNS
    )
    sql = f"""SELECT agent_id, count(*) AS line_count, {shares_sql}
              FROM (SELECT DISTINCT order_line_id, agent_id, bol_action_type FROM $base_lines)
              WHERE agent_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20"""
    result = agent_segments(spark, rough).where("segment_no BETWEEN 1 AND 4")
    assert_matches_sql(
        result.drop("segment_no", "distance"), expand_sql_references(sql), rough
    )
    assert agent_segments(spark, rough, min_lines=10**6).count() == 0
