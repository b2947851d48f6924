"""A small bidirectional gated recurrent network over bytes, in numpy.

All sequences of a call have the same length, so that no step is padded.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(n_labels: int, hidden: int, rng: np.random.Generator) -> Params:
    """Random weights: byte inputs ``x``, recurrence ``u`` (gates z, r, candidate n) per direction, output."""
    scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
    params = {f"{name}{way}": scaled(*shape) for way in "fb" for name, shape in (("x", (256, 3 * hidden)), ("u", (hidden, 3 * hidden)))}
    return params | {"out": scaled(2 * hidden, n_labels), "bias": np.zeros(n_labels, np.float32)}


def _sigmoid(a: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * a) + 0.5


def _run(seqs: np.ndarray, x: np.ndarray, u: np.ndarray, trace: list | None) -> np.ndarray:
    """States after each step, (steps, sequences, hidden); ``trace`` gets what the way back needs."""
    size, h = u.shape[0], np.zeros((len(seqs), u.shape[0]), x.dtype)
    states = np.empty((seqs.shape[1], *h.shape), x.dtype)
    for t in range(seqs.shape[1]):
        inputs, own = x[seqs[:, t]], h @ u
        gates = _sigmoid(inputs[:, : 2 * size] + own[:, : 2 * size])
        z, r = gates[:, :size], gates[:, size:]
        n = np.tanh(inputs[:, 2 * size :] + r * own[:, 2 * size :])
        if trace is not None:
            trace.append((h, z, r, n, own[:, 2 * size :]))
        h = states[t] = n + z * (h - n)
    return states


def label_positions(params: Params, seqs: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every byte, (steps, sequences, labels), and the states below them."""
    ahead = _run(seqs, params["xf"], params["uf"], traces[0] if traces else None)
    back = _run(seqs[:, ::-1], params["xb"], params["ub"], traces[1] if traces else None)[::-1]
    states = np.concatenate([ahead, back], axis=2)
    logits = states @ params["out"] + params["bias"]
    odds = np.exp(logits - logits.max(axis=2, keepdims=True))
    return odds / odds.sum(axis=2, keepdims=True), states


def gradients(params: Params, seqs: np.ndarray, targets: np.ndarray) -> tuple[float, Params]:
    """Mean cross-entropy over all positions and its gradient, by backpropagation through time.

    ``targets`` has a distribution over the labels for each sequence.
    """
    traces: tuple[list, list] = ([], [])
    probs, states = label_positions(params, seqs, traces)
    n = seqs.size
    loss = -float((targets * np.log(np.maximum(probs, 1e-12))).sum()) / n
    error = (probs - targets) / n
    grads = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "bias": error.sum(axis=(0, 1))}
    size = params["uf"].shape[0]
    below = error @ params["out"].T
    for way, trace, bytes_, down in (
        ("f", traces[0], seqs, below[:, :, :size]),
        ("b", traces[1], seqs[:, ::-1], below[::-1, :, size:]),
    ):
        u = params[f"u{way}"]
        gx, gu, gh = np.zeros_like(params[f"x{way}"]), np.zeros_like(u), np.zeros_like(down[0])
        for t in reversed(range(len(trace))):
            h, z, r, cand, own = trace[t]
            gh = gh + down[t]
            g_cand = gh * (1 - z) * (1 - cand**2)
            g_z = gh * (h - cand) * z * (1 - z)
            g_r = g_cand * own * r * (1 - r)
            np.add.at(gx, bytes_[:, t], np.concatenate([g_z, g_r, g_cand], axis=1))
            g_own = np.concatenate([g_z, g_r, g_cand * r], axis=1)
            gu += h.T @ g_own
            gh = gh * z + g_own @ u.T
        grads[f"x{way}"], grads[f"u{way}"] = gx, gu
    return loss, grads


def train(
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n_labels: int, hidden: int, steps: int, batch: int = 512
) -> Params:
    """Fits the network with Adam.

    ``groups`` has (sequences, targets, weights) for each length; a step draws
    one length and then its sequences, both by weight.
    """
    rng = np.random.default_rng(0)
    params = new_params(n_labels, hidden, rng)
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    mass = np.array([w.sum() * s.shape[1] for s, _, w in groups])
    ends = [np.cumsum(w) for _, _, w in groups]
    for step in range(1, steps + 1):
        g = rng.choice(len(groups), p=mass / mass.sum())
        seqs, targets, _ = groups[g]
        picked = np.minimum(np.searchsorted(ends[g], rng.random(batch) * ends[g][-1]), len(seqs) - 1)
        _, grads = gradients(params, seqs[picked], targets[picked])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g_k in grads.items():
            mean[k] += 0.1 * (g_k - mean[k])
            square[k] += 0.01 * (g_k**2 - square[k])
            correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            params[k] -= (rate * correction * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return params
