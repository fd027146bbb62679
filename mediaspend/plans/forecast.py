"""What the sales models are good for: forecasts of unseen years, and better budgets.

Both jobs lay an advertiser's spine weeks in arrays (200 weeks, set by the
modelling period) and solve small regressions on them inside Spark's tasks;
advertisers are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from mediaspend.plans.sales import MEDIA, NEGLIGIBLE, media_and_sales, weekly_series, with_gaps

TEST_YEARS = (2019, 2020, 2021)
SEASON_WEEKS = 52
#: Squared errors this close, as a share of the sales' own variation, are equal fits.
EQUAL_FIT = 1e-12


def _advertisers(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Id, week keys, media spend (a column per medium) and sales of each advertiser whose sales vary."""
    for row, sales in zip(batch.itertuples(index=False), with_gaps(batch["sales"])):
        known = sales[~np.isnan(sales)]
        if len(known) and known.std() > NEGLIGIBLE * abs(known.mean()):
            yield row.advertiser_id, np.asarray(row.year_week), np.column_stack([getattr(row, m) for m in MEDIA]), sales


def centred(values: np.ndarray) -> np.ndarray:
    """Columns less their means; a column that is constant but for rounding becomes 0."""
    mean = values.mean(axis=0)
    rest = values - mean
    return np.where(rest.std(axis=0) > NEGLIGIBLE * np.abs(mean), rest, 0.0)


# ---------------------------------------------------------------- backtest --

def forecast(spend: np.ndarray, sales: np.ndarray, new_spend: np.ndarray) -> np.ndarray:
    """Sales that the least-squares fit of ``sales`` on ``spend`` expects for ``new_spend``.

    Media that the past cannot tell apart share their effect (the smallest
    coefficients among equal fits), and a medium that never varied has none.
    """
    effects = np.linalg.pinv(centred(spend), rcond=NEGLIGIBLE) @ (sales - sales.mean())
    return sales.mean() + (new_spend - spend.mean(axis=0)) @ effects


def backtest(weeks: DataFrame, test_years: tuple[int, ...] = TEST_YEARS) -> DataFrame:
    """Errors of two forecasts per advertiser and test year, from rows of every spine week.

    The model learns from the weeks of earlier years alone; the other forecast
    repeats the sales of 52 weeks before.  Both are scored on the same weeks:
    those with sales, then and 52 weeks earlier.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for advertiser, keys, spend, sales in _advertisers(batch):
                repeated = np.concatenate([np.full(SEASON_WEEKS, np.nan), sales[:-SEASON_WEEKS]])
                for year in test_years:
                    scored = (keys // 100 == year) & ~np.isnan(sales) & ~np.isnan(repeated)
                    past = (keys // 100 < year) & ~np.isnan(sales)
                    if scored.any() and past.any():
                        expected = forecast(spend[past], sales[past], spend[scored])
                        rows.append((advertiser, year, scored.sum(), np.abs(expected - sales[scored]).mean(),
                                     np.abs(repeated[scored] - sales[scored]).mean()))
            yield pd.DataFrame(rows, columns=["advertiser_id", "test_year", "weeks", "model_error", "repeat_error"])

    return weekly_series(weeks).mapInPandas(
        score, "advertiser_id bigint, test_year int, weeks bigint, model_error double, repeat_error double")


def media_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does media spend predict the sales of an unseen year better than last year's sales do?

    A fit always looks good on the weeks it was made from.  Before budgets
    follow it, it should beat the plainest forecast on weeks it has not seen.
    """
    return backtest(media_and_sales(spark, data_dir))


# ------------------------------------------------------------ budget split --

def helpful_effects(drivers: np.ndarray, sales: np.ndarray) -> np.ndarray:
    """Effects of the least-squares fit with intercept in which no effect is negative.

    In the best such fit the media with an effect have their plain
    least-squares effects, so it is found among the fits on each subset.  Of
    equal fits the one with the smallest effects counts.
    """
    drivers, rest = centred(drivers), sales - sales.mean()
    media = drivers.shape[1]
    fits = []
    for size in range(media + 1):
        for subset in combinations(range(media), size):
            effects = np.zeros(media)
            if subset:
                effects[list(subset)] = np.linalg.pinv(drivers[:, subset], rcond=NEGLIGIBLE) @ rest
            if (effects >= 0).all():
                fits.append((((rest - drivers @ effects) ** 2).sum(), effects))
    equal = min(error for error, _ in fits) + EQUAL_FIT * (rest ** 2).sum()
    best = min((effects for error, effects in fits if error <= equal), key=lambda effects: (effects ** 2).sum())
    return np.where(best >= 1e-6 * best.max(), best, 0.0)


def best_split(effects: np.ndarray, budget: float, most: np.ndarray) -> np.ndarray:
    """The spends that maximise Σ effect × √spend within the budget and each medium's ``most``.

    Without limits every medium gets money in proportion to its squared
    effect.  Media that would exceed their limit stay at it, and the others
    share what is left in the same way.
    """
    spend = np.zeros(len(effects))
    open_media = effects > 0
    while open_media.any():
        weight = np.where(open_media, effects / effects.max(), 0.0) ** 2
        share = max(budget - spend[~open_media].sum(), 0.0) * weight / weight.sum()
        full = open_media & (share >= most)
        if not full.any():
            return np.where(open_media, share, spend)
        spend[full] = most[full]
        open_media &= ~full
    return spend


def budget_split(weeks: DataFrame) -> DataFrame:
    """Present and best weekly spend per advertiser and medium, from rows of every spine week."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for advertiser, _, spend, sales in _advertisers(batch):
                known = ~np.isnan(sales)
                spend = spend[known].clip(0)
                effects = helpful_effects(np.sqrt(spend), sales[known])
                actual = spend.mean(axis=0)
                best = best_split(effects, actual.sum(), spend.max(axis=0))
                gain = effects @ (np.sqrt(best) - np.sqrt(spend).mean(axis=0))
                rows += [(advertiser, *medium, gain) for medium in zip(MEDIA, effects, actual, best)]
            yield pd.DataFrame(rows, columns=["advertiser_id", "medium", "effect", "actual_spend", "best_spend",
                                              "sales_gain"])

    return weekly_series(weeks).mapInPandas(
        split, "advertiser_id bigint, medium string, effect double, actual_spend double, "
               "best_spend double, sales_gain double")


def media_budget_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to split each advertiser's present weekly budget for the highest predicted sales.

    Sales follow the square root of spend, so each further unit of money in a medium
    brings less than the one before.  No medium gets more than it had in its
    highest week, beyond which the model has seen nothing.
    """
    return budget_split(media_and_sales(spark, data_dir))
