"""A small bidirectional LSTM that labels every element of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BiLSTMLabeller:
    """Probability of label 1 for each step, from the whole sequence before and after it.

    Inputs are ``(steps, sequences, features)``; ``mask`` is 0 for the padding at the end
    of shorter sequences, which changes nothing.
    """

    def __init__(self, n_features: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
        for way in ("f", "b"):
            self.weights[f"x{way}"] = rng.normal(0, 0.15, (n_features, 4 * hidden))
            self.weights[f"h{way}"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            self.weights[f"c{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # start by remembering
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def project(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """The input's share of all gates, which needs no order and can be made in parts."""
        return {way: x @ self.weights[f"x{way}"] + self.weights[f"c{way}"] for way in ("f", "b")}

    def _run(self, way: str, gates: np.ndarray, mask: np.ndarray, kept: list | None = None) -> np.ndarray:
        size, recurrent = self.hidden, self.weights[f"h{way}"]
        h = c = np.zeros((gates.shape[1], size), np.float32)
        states = np.empty((*gates.shape[:2], size), np.float32)
        steps = range(len(gates)) if way == "f" else range(len(gates) - 1, -1, -1)
        for t in steps:
            z = gates[t] + h @ recurrent
            open_ = _sigmoid(z[:, : 3 * size])
            i, f, o = open_[:, :size], open_[:, size : 2 * size], open_[:, 2 * size :]
            g = np.tanh(z[:, 3 * size :])
            new = f * c + i * g
            squashed = np.tanh(new)
            m = mask[t][:, None]
            if kept is not None:
                kept.append((t, h, c, i, f, o, g, squashed, m))
            c = m * new + (1 - m) * c
            h = m * (o * squashed) + (1 - m) * h
            states[t] = h
        return states

    def predict(self, gates: dict[str, np.ndarray], mask: np.ndarray) -> np.ndarray:
        """Probabilities ``(steps, sequences)`` from :meth:`project`'s result."""
        states = np.concatenate([self._run(way, gates[way], mask) for way in ("f", "b")], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy for every weight."""
        gates, kept = self.project(x), {"f": [], "b": []}
        states = {way: self._run(way, gates[way], mask, kept[way]) for way in ("f", "b")}
        both = np.concatenate([states["f"], states["b"]], axis=2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - labels) * mask / mask.sum()
        found = {"out": np.einsum("tn,tnh->h", error, both), "bias": error.sum(keepdims=True).reshape(1)}
        for k, way in enumerate(("f", "b")):
            from_out = error[:, :, None] * self.weights["out"][k * self.hidden : (k + 1) * self.hidden]
            recurrent = self.weights[f"h{way}"]
            dz_all, dh, dc = np.empty_like(gates[way]), 0.0, 0.0
            found[f"h{way}"] = np.zeros_like(recurrent)
            for t, h, c, i, f, o, g, squashed, m in reversed(kept[way]):
                dh = dh + from_out[t]
                own = m * dh
                dnew = m * dc + own * o * (1 - squashed**2)
                dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), own * squashed * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
                found[f"h{way}"] += h.T @ dz
                dh, dc = (1 - m) * dh + dz @ recurrent.T, (1 - m) * dc + dnew * f
                dz_all[t] = dz
            flat = dz_all.reshape(-1, 4 * self.hidden)
            found[f"x{way}"], found[f"c{way}"] = x.reshape(-1, x.shape[2]).T @ flat, flat.sum(axis=0)
        return found

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01) -> None:
        """Adam steps over ``(inputs, mask, labels)`` batches."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            for x, mask, labels in batches:
                step += 1
                for k, g in self.gradients(x, mask, labels).items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
