"""Shared classifier utilities for sampling labelled examples and minimising a smooth loss."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import whole_text

# The sampled ids and labels are broadcast, which takes tens of megabytes at this limit.
MAX_EXAMPLES = 1_000_000


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` ids, sampled by lowest hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and an id with
    both is labelled 1. A broadcast join avoids shuffling the texts.
    """
    if not 0 <= limit <= MAX_EXAMPLES:
        raise ValueError(f"a sample has at most {MAX_EXAMPLES} labelled documents")
    valid_labels = labels.where(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", whole_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iter: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find the minimiser of a convex function by L-BFGS. ``objective`` returns (loss, gradient)."""
    params = initial_params.astype(float)
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= tolerance * max(abs(loss), 1):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
