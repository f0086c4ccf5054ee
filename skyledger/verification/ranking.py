"""Model rankings per city. Models cover different hours, so only shared cases are compared."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import round_for_comparison
from skyledger.providers import MODELS
from skyledger.verification.pairs import CASE_KEY, temperature_pairs


def rank_models(pairs: DataFrame) -> DataFrame:
    """Rank the four models in each city by temperature error, using only cases covered by all four."""
    abs_errors = (
        F.max(F.when(F.col("model") == model, F.abs("error"))).alias(model)
        for model in MODELS
    )
    rank = F.rank().over(
        Window.partitionBy("city").orderBy(round_for_comparison(F.col("total")))
    )
    return (
        temperature_pairs(pairs)
        .groupBy(*CASE_KEY)
        .agg(*abs_errors)
        .dropna()
        .groupBy("city")
        .agg(
            F.count("*").alias("cases"),
            *(F.sum(model).alias(model) for model in MODELS)
        )
        .unpivot(["city", "cases"], list(MODELS), "model", "total")
        .select(
            "city",
            "model",
            "cases",
            (F.col("total") / F.col("cases")).alias("mae"),
            rank.alias("model_rank"),
        )
    )


def fit_bradley_terry(wins: np.ndarray) -> np.ndarray:
    """Return maximum-likelihood strengths, summing to 1, where ``wins[a, b]`` counts wins of a over b.

    Every pair of models must have wins in both directions. Newton steps on the log strengths are capped
    at one unit to avoid overshooting on imbalanced win counts.
    """
    comparisons = wins + wins.T
    log_strengths = np.zeros(len(wins))
    for _ in range(200):
        win_prob = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        gradient = (wins * win_prob.T - wins.T * win_prob).sum(axis=1)
        curvature = comparisons * win_prob * win_prob.T
        # Only differences are identifiable, so the first model's log strength is fixed at zero.
        step = np.linalg.solve(
            (np.diag(curvature.sum(axis=1)) - curvature)[1:, 1:], gradient[1:]
        )
        step_norm = np.abs(step).max()
        log_strengths[1:] += step / max(1.0, step_norm)
        if step_norm < 1e-10:
            strengths = np.exp(log_strengths - log_strengths.max())
            return strengths / strengths.sum()
    raise ArithmeticError("The strengths did not converge.")


def _rate_city_models(records: pa.Table) -> pa.Table:
    models, model_indices = np.unique(records["model"].to_numpy(), return_inverse=True)
    wins = np.zeros((len(models), len(models)))
    wins[model_indices, np.searchsorted(models, records["rival"].to_numpy())] = records[
        "wins"
    ].to_numpy()
    return pa.table(
        {
            "city": pa.repeat(records["city"][0], len(models)),
            "model": models,
            "duels": (wins + wins.T).sum(axis=1).round().astype(np.int64),
            "wins": wins.sum(axis=1),
            "strength": fit_bradley_terry(wins + 1 - np.eye(len(models))),
        }
    )


def estimate_model_strengths(pairs: DataFrame) -> DataFrame:
    """Estimate each model's Bradley-Terry ``strength`` per city from pairwise comparisons on shared cases.

    The smaller absolute temperature error wins, and a tie counts as half a win. A pseudocount of one win
    in each direction is added between all rated models, so an unbeaten model's estimate stays finite.

    Each case is first reduced to a ranking of its models, and identical rankings are counted. Pairwise
    wins are derived from these few counts, so the solver receives one small win matrix per city.
    """
    abs_errors = F.col("entries.miss")
    ranks = F.transform(abs_errors, lambda error: F.array_position(abs_errors, error))
    rank = F.col("own.places")
    opponent_rank = F.col("other.places")
    score = (F.signum(opponent_rank - rank) + 1) / 2
    return (
        temperature_pairs(pairs)
        .groupBy(*CASE_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        round_for_comparison(F.abs("error")).alias("miss"), "model"
                    )
                )
            ).alias("entries")
        )
        .groupBy("city", F.col("entries.model").alias("models"), ranks.alias("places"))
        .agg(F.count("*").alias("cases"))
        .withColumn("own", F.explode(F.arrays_zip("models", "places")))
        .withColumn(
            "other",
            F.explode(F.array_remove(F.arrays_zip("models", "places"), F.col("own"))),
        )
        .groupBy(
            "city",
            F.col("own.models").alias("model"),
            F.col("other.models").alias("rival"),
        )
        .agg(F.sum(F.col("cases") * score).alias("wins"))
        .groupBy("city")
        .applyInArrow(
            _rate_city_models,
            "city string, model string, duels bigint, wins double, strength double",
        )
    )
