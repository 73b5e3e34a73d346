"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Arrays = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(inputs: int, hidden: int, seed: int) -> Arrays:
    """Random weights for both directions (``f`` and ``b``), the attention and the output."""
    draw = np.random.default_rng(seed)
    some = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    out = {"attend": some(2 * hidden), "out": some(2 * hidden), "bias": np.zeros(1, np.float32)}
    for d in "fb":
        out |= {f"w{d}": some(inputs, 3 * hidden), f"u{d}": some(hidden, 3 * hidden), f"c{d}": np.zeros(3 * hidden, np.float32)}
    return out


def run_direction(x: np.ndarray, w: np.ndarray, u: np.ndarray, c: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states of a gated recurrent layer over time-major ``x``; with ``keep``, also what learning needs."""
    hidden, state, kept = u.shape[0], np.zeros((x.shape[1], u.shape[0]), np.float32), []
    states = np.empty((*x.shape[:2], hidden), np.float32)
    for t in range(len(x)):
        given, past = x[t] @ w + c, state @ u
        gates = sigmoid(given[:, :2 * hidden] + past[:, :2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[:, 2 * hidden:] + reset * past[:, 2 * hidden:])
        if keep:
            kept.append((state, past[:, 2 * hidden:], update, reset, new))
        state = new + update * (state - new)
        states[t] = state
    return states, kept


def learn_direction(x: np.ndarray, u: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of a layer's weights from those of its states."""
    gw, gu, gc, back = np.zeros((x.shape[2], u.shape[1])), np.zeros(u.shape), np.zeros(u.shape[1]), 0.0
    for t in range(len(x) - 1, -1, -1):
        state, past, update, reset, new = kept[t]
        g = slope[t] + back
        g_new = g * (1 - update) * (1 - new ** 2)
        g_update, g_reset = g * (state - new) * update * (1 - update), g_new * past * reset * (1 - reset)
        own, before = np.hstack([g_update, g_reset, g_new]), np.hstack([g_update, g_reset, g_new * reset])
        gw, gu, gc = gw + x[t].T @ own, gu + state.T @ before, gc + own.sum(0)
        back = g * update + before @ u.T
    return gw, gu, gc


def forward(p: Arrays, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Log-odds of each window. ``x`` is time by window by input; ``real`` marks places that hold a word."""
    ahead, kept_f = run_direction(x, p["wf"], p["uf"], p["cf"], keep)
    behind, kept_b = run_direction(x[::-1], p["wb"], p["ub"], p["cb"], keep)
    states = np.concatenate([ahead, behind[::-1]], 2)
    score = np.where(real, states @ p["attend"], -30.0)
    share = np.exp(score - score.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    return pooled @ p["out"] + p["bias"], (states, share, pooled, kept_f, kept_b)


def gradients(p: Arrays, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> Arrays:
    """Gradients of the mean logistic loss."""
    logit, (states, share, pooled, kept_f, kept_b) = forward(p, x, real, keep=True)
    g = (sigmoid(logit) - label) / len(label)
    g_pooled = g[:, None] * p["out"]
    g_share = np.einsum("nh,tnh->tn", g_pooled, states)
    g_score = share * (g_share - (share * g_share).sum(0)) * real
    g_states = share[..., None] * g_pooled + g_score[..., None] * p["attend"]
    out = {"out": pooled.T @ g, "bias": g.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", g_score, states)}
    hidden = len(p["out"]) // 2
    for d, inputs, kept, slope in (("f", x, kept_f, g_states[..., :hidden]), ("b", x[::-1], kept_b, g_states[::-1, :, hidden:])):
        out |= dict(zip((f"w{d}", f"u{d}", f"c{d}"), learn_direction(inputs, p[f"u{d}"], kept, slope), strict=True))
    return out


def train(x: np.ndarray, real: np.ndarray, label: np.ndarray, hidden: int = 8, steps: int = 500, batch: int = 256,
          rate: float = 0.01, seed: int = 3) -> Arrays:
    """Fit by Adam on batches that hold as many windows of either class."""
    draw, p = np.random.default_rng(seed), initial(x.shape[2], hidden, seed)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    classes = [np.flatnonzero(label == k) for k in (0, 1)]
    for step in range(1, steps + 1):
        i = np.concatenate([draw.choice(k, batch // 2) for k in classes])
        for k, g in gradients(p, x[:, i], real[:, i], label[i]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g ** 2 - square[k])
            p[k] -= (rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return p
