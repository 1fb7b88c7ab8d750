"""The mix of tickers that would have varied least, without ever holding all tickers in one place.

An optimal mix needs no more tickers than there are days.  So a small problem is
solved for few tickers, all others are tested against its solution in one pass
over their returns, and those that would lower the risk most join the few, until
none is left that would.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.indicators import daily_return

LEAST_RETURNS = 200
TRADING_DAYS = 252
# Tickers that join after each pass, and how much lower the variance might still be at the end.
JOINING = 64
TOLERANCE = 1e-3


class Mix(NamedTuple):
    weights: dict[str, float]  # of the tickers held; all others have none
    volatility: float


def least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Non-negative weights whose sum of the columns comes nearest to the target, by active sets."""
    weights = np.zeros(columns.shape[1])
    held = np.zeros(len(weights), bool)
    for _ in range(10 * len(weights)):
        pull = columns.T @ (target - columns @ weights)
        pull[held] = -np.inf
        if pull.max() <= 1e-12:
            break
        held[pull.argmax()] = True
        while True:
            best = np.zeros(len(weights))
            best[held] = np.linalg.lstsq(columns[:, held], target, rcond=None)[0]
            if best[held].min() > 0:
                break
            # Go towards the best only as far as no weight turns negative, and let go of what reached zero.
            falling = held & (best <= 0)
            step = (weights[falling] / np.maximum(weights[falling] - best[falling], 1e-300)).min()
            weights += step * (best - weights)
            held &= weights > 1e-12
            weights[~held] = 0
            if not held.any():
                break
        weights = best * held
    return weights


def least_variance(returns: np.ndarray) -> np.ndarray:
    """Weights, none negative and 1 in all, under which the columns' sum varies least."""
    moves = returns - returns.mean(axis=0)
    scale = np.sqrt((moves**2).sum(axis=0).min()) or 1.0
    # One more row asks for weights that add up to one; what is missed scales them all alike.
    weights = least_squares(np.vstack([moves / scale, np.ones(moves.shape[1])]), np.append(np.zeros(len(moves)), 1.0))
    return weights / weights.sum()


def yearly_returns(bars: DataFrame, after: str, until: str, least: int = LEAST_RETURNS) -> tuple[DataFrame, int]:
    """Returns of the tickers with at least `least` of them after one day and until another: ticker, day, return.

    Days are numbered from 0 by the dates that `bars` has in between; also returns how many these are.
    """
    rows = daily_return(bars).where(F.col("date").between(F.date_add(F.lit(after).cast("date"), 1), F.lit(until).cast("date")))
    dates = [row["date"] for row in rows.select("date").distinct().orderBy("date").collect()]
    numbers = bars.sparkSession.createDataFrame([(date, day) for day, date in enumerate(dates)], "date date, day int")
    found = rows.where(F.col("daily_return").isNotNull()).join(numbers, "date").select("ticker", "day", "daily_return")
    enough = found.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return found.join(enough.select("ticker"), "ticker", "left_semi"), len(dates)


def least_risk_mix(returns: DataFrame, days: int) -> Mix | None:
    """The mix of least volatility of the tickers in `returns`; a day without a return counts as 0.

    `returns` is read once per round, so it should be a written table.  At most
    one column per day and those that join reach the driver.
    """
    held: dict[str, np.ndarray] = {}
    best: Mix | None = None
    per_ticker = returns.groupBy("ticker")
    score = F.var_samp("daily_return")
    while True:
        cheapest = per_ticker.agg(score.alias("score")).orderBy("score", "ticker").limit(JOINING).collect()
        if not cheapest:
            return None
        joining = [row["ticker"] for row in cheapest]
        if best is not None:
            joining = [row["ticker"] for row in cheapest if row["score"] < variance * (1 - TOLERANCE) and row["ticker"] not in held]
            if not joining:
                return best
        columns = {ticker: np.zeros(days) for ticker in joining}
        for row in returns.where(F.col("ticker").isin(joining)).collect():
            columns[row["ticker"]][row["day"]] = row["daily_return"]
        held |= columns
        matrix = np.column_stack(list(held.values()))
        weights = least_variance(matrix)
        held = {ticker: column for (ticker, column), weight in zip(held.items(), weights, strict=True) if weight > 0}
        weights = weights[weights > 0]
        mix = np.column_stack(list(held.values())) @ weights
        moves = mix - mix.mean()
        variance = moves @ moves / (days - 1)
        volatility = float(np.sqrt(variance * TRADING_DAYS))
        if best is not None and not volatility < best.volatility:
            # Tickers that join always lower the risk, unless all that is left of it is rounding:
            # more tickers than days can cancel each other's moves completely.
            return best
        best = Mix(dict(zip(held, weights.tolist(), strict=True)), volatility)
        # Covariance of a ticker with the mix: its returns weighted by how far the mix was from its mean.
        apart = F.array(*[F.lit(float(move)) for move in moves / (days - 1)])
        score = F.sum(F.col("daily_return") * F.get(apart, F.col("day")))
