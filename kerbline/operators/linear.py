"""Iterative solver for sparse linear systems stored as DataFrames."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.plans.scratch import materialise

_STEPS_PER_CHECKPOINT = 12


def solve_flow(
    sources: DataFrame, coefficients: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Solve for each ``node``'s ``total``: its own ``amount`` plus the inflow from other nodes.

    ``coefficients`` holds the ``share`` of a ``node``'s total that flows to a ``target``. The
    absolute values of each node's shares must sum to less than 1. Iteration stops when the L1 norm
    of the residual is at most ``tolerance`` times the L1 norm of the amounts.

    The residual is propagated along the edges several times in one query plan. Instead of simply
    summing the resulting terms, a least-squares fit weights them to minimise the residual, as in
    restarted GMRES. Only norms and inner products are collected to the driver.
    """
    state = sources.select(
        "node", F.lit(0.0).alias("total"), F.col("amount").alias("term_0")
    )
    self_loops = sources.select(
        "node", F.col("node").alias("target"), F.lit(None).alias("share")
    )
    edges = materialise(
        coefficients.select("node", "target", "share").unionByName(self_loops)
    )
    (residual_norm,) = _compute_l1_norms(state, F.col("term_0"))
    threshold = residual_norm * tolerance
    while residual_norm > threshold:
        for step in range(_STEPS_PER_CHECKPOINT):
            state = _propagate_flow(state, edges, step)
        state = materialise(state)
        terms = [F.col(f"term_{step}") for step in range(_STEPS_PER_CHECKPOINT + 1)]
        # Unit weights always reduce the residual; use the fitted weights when they do better.
        candidate_weights = [
            np.ones(_STEPS_PER_CHECKPOINT),
            _fit_weights(state, terms, residual_norm),
        ]
        residuals = [
            _weighted_sum(terms, -np.diff([1, *weights, 0]))
            for weights in candidate_weights
        ]
        residual_norm, best_index = min(
            zip(_compute_l1_norms(state, *residuals), range(len(candidate_weights)))
        )
        total = F.col("total") + _weighted_sum(terms, candidate_weights[best_index])
        state = state.select(
            "node", total.alias("total"), residuals[best_index].alias("term_0")
        )
    return state.select("node", "total")


def _propagate_flow(state: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Add the next term. Existing columns are carried through each node's null-share self-loop,
    so that the plan scans the state only once."""
    is_self_loop = F.col("share").isNull()
    carried_cols = (
        F.max(F.when(is_self_loop, F.col(name))).alias(name)
        for name in state.columns[1:]
    )
    inflow = F.zeroifnull(F.sum(F.col(f"term_{step}") * F.col("share"))).alias(
        f"term_{step + 1}"
    )
    return (
        state.join(edges, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(*carried_cols, inflow)
    )


def _fit_weights(state: DataFrame, terms: list[Column], scale: float) -> np.ndarray:
    vectors = [
        *(term - next_term for term, next_term in zip(terms, terms[1:])),
        terms[0],
    ]
    scaled = state.select(
        *((vector / scale).alias(f"v{i}") for i, vector in enumerate(vectors))
    )
    index_pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    gram_matrix = np.zeros((len(vectors), len(vectors)))
    inner_products = scaled.selectExpr(
        [f"sum(v{i} * v{j})" for i, j in index_pairs]
    ).first()
    for (i, j), value in zip(index_pairs, inner_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    norms = np.sqrt(gram_matrix.diagonal()[:-1])
    norms[norms == 0] = 1
    cosines = gram_matrix[:-1, :-1] / norms / norms[:, None]
    return (
        np.linalg.lstsq(cosines, gram_matrix[:-1, -1] / norms, rcond=1e-13)[0] / norms
    )


def _weighted_sum(terms: list[Column], weights: np.ndarray) -> Column:
    return sum(
        (term * float(weight) for term, weight in zip(terms, weights)), F.lit(0.0)
    )


def _compute_l1_norms(state: DataFrame, *vectors: Column) -> list[float]:
    return list(
        state.agg(*(F.zeroifnull(F.sum(F.abs(vector))) for vector in vectors)).first()
    )
