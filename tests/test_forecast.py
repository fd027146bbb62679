"""Forecasts and budget splits against direct fits and trial splits."""

import os

import numpy as np
import pytest

from mediaspend.functions import MODEL_SPINE
from mediaspend.plans.forecast import backtest, best_split, budget_split, helpful_effects, media_budget_split, media_model_backtest

WEEKS = "advertiser_id bigint, year_week int, search double, video double, display double, booked double, sales double"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_later_sales_change_no_forecast(spark):
    """Made-up weeks whose last year is doubled: errors of the years before stay as they were."""
    rng = np.random.default_rng(5)
    spend = rng.uniform(0, 100, (len(MODEL_SPINE), 4)).round(2)
    sales = spend @ [3, 2, 1, 0] + 50

    def errors(sales):
        rows = [(1, week, *map(float, media), float(s)) for week, media, s in zip(MODEL_SPINE, spend, sales)]
        return {r["test_year"]: r["model_error"] for r in backtest(spark.createDataFrame(rows, WEEKS)).collect()}

    plain = errors(sales)
    assert set(plain) == {2019, 2020, 2021} and max(plain.values()) < 1e-6
    last = np.array(MODEL_SPINE) > 202100
    doubled = errors(np.where(last, 2 * sales, sales))
    assert doubled[2020] == plain[2020]
    assert doubled[2021] == pytest.approx(sales[last].mean())


def test_limits_hand_the_rest_on():
    assert best_split(np.array([2.0, 1.0, 1.0, 0.0]), 60.0, np.array([99.0, 99.0, 99.0, 99.0])) == pytest.approx([40, 10, 10, 0])
    assert best_split(np.array([2.0, 1.0, 1.0, 0.0]), 60.0, np.array([20.0, 99.0, 99.0, 99.0])) == pytest.approx([20, 20, 20, 0])
    assert best_split(np.array([2.0, 1.0, 0.0, 0.0]), 60.0, np.array([20.0, 5.0, 9.0, 9.0])) == pytest.approx([20, 5, 0, 0])
    assert best_split(np.zeros(4), 60.0, np.ones(4)) == pytest.approx(np.zeros(4))


def test_equal_media_share_an_effect_and_harmful_ones_have_none(spark):
    """Made-up drivers: two that move together, one constant, one that lowers sales."""
    rng = np.random.default_rng(7)
    a, b = rng.uniform(0, 9, 40), rng.uniform(0, 9, 40)
    effects = helpful_effects(np.column_stack([a, a, np.full(40, 7.1), b]), 4 * a - 3 * b + 5)
    assert effects[0] == pytest.approx(effects[1]) and effects[0] > 0
    assert effects[2] == 0 and effects[3] == 0
    rows = [(1, week, 1.0, 2.0, 3.0, -4.0, float(i % 5)) for i, week in enumerate(MODEL_SPINE)]
    split = budget_split(spark.createDataFrame(rows, WEEKS)).collect()
    assert [(r["effect"], r["best_spend"], r["sales_gain"]) for r in split] == [(0, 0, 0)] * 4
    assert [r["actual_spend"] for r in split] == [1, 2, 3, 0]
