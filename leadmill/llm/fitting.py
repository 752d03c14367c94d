"""Distributed training of convex models on Spark by parameter averaging.

One task fits each shard of the training data, and Spark averages the weights. See Mann et
al., "Efficient Large-Scale Distributed Training of Conditional Maximum Entropy Models" (2009).
"""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_by_parameter_averaging(
    train_df: DataFrame,
    fit_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    n_weights: int,
) -> np.ndarray:
    """Fit one model per `shard` value and average the weights. Empty input returns zeros.

    `fit_fn` receives a shard's rows sorted by `doc_id` and `digest`, so task retries are
    deterministic. It returns the indices and values of the weights it has training data for.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        indices, weights = fit_fn(
            shard.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        )
        # Append a constant weight of 1, whose sum is the number of shards.
        return pa.table(
            {"index": np.append(indices, n_weights), "weight": np.append(weights, 1.0)}
        )

    shard_weights = train_df.groupBy("shard").applyInArrow(
        fit_shard, "index long, weight double"
    )
    sums = shard_weights.groupBy("index").agg(F.sum("weight").alias("weight")).toArrow()
    dense_sums = np.zeros(n_weights + 1)
    dense_sums[sums["index"].to_numpy()] = sums["weight"].to_numpy()
    # Casting to float32 also masks rounding differences caused by the summation order.
    return (dense_sums[:-1] / max(dense_sums[-1], 1)).astype(np.float32)


def minimize_lbfgs(
    objective: Objective, n_weights: int, iterations: int, history_size: int = 8
) -> np.ndarray:
    """Minimize `objective` with L-BFGS, starting from zero. It must return a loss and its gradient."""
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history = deque(maxlen=history_size)
    for _ in range(iterations):
        direction = _lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(weights - step_size * direction)
            if new_loss < loss - 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return weights
        step = -step_size * direction
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - grad_diff @ direction / curvature) * step
    return direction
