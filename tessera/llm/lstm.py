"""A small bidirectional LSTM in numpy that labels every element of a sequence with 0 or 1."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BiLstm:
    def __init__(self, inputs: int, hidden: int, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.p: dict[str, np.ndarray] = {}
        for way in "fb":
            self.p[way + "x"] = draw.normal(0, 0.1, (inputs, 4 * hidden)).astype(np.float32)
            self.p[way + "h"] = draw.normal(0, 0.1, (hidden, 4 * hidden)).astype(np.float32)
            self.p[way + "c"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)  # forget gates start open
        self.p["out"] = draw.normal(0, 0.1, 2 * hidden).astype(np.float32)
        self.p["bias"] = np.zeros(1, np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (rows, time, hidden); padding leaves the state as it is."""
        rows, time, _ = x.shape
        gates_in = x @ self.p[way + "x"] + self.p[way + "c"]
        h = c = np.zeros((rows, self.hidden), np.float32)
        out, kept, n = np.zeros((rows, time, self.hidden), np.float32), [], self.hidden
        for t in range(time) if way == "f" else range(time - 1, -1, -1):
            z = gates_in[:, t] + h @ self.p[way + "h"]
            gate, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o, m = gate[:, :n], gate[:, n : 2 * n], gate[:, 2 * n :], mask[:, t, None]
            c_new = f * c + i * new
            if keep:
                kept.append((t, h, c, i, f, o, new, np.tanh(c_new)))
            h, c = m * o * np.tanh(c_new) + (1 - m) * h, m * c_new + (1 - m) * c
            out[:, t] = h
        return out, kept

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every element; ``mask`` is 1 for real elements and 0 for padding."""
        states = np.concatenate([self._run(way, x, mask, False)[0] for way in "fb"], axis=2)
        return _sigmoid(states @ self.p["out"] + self.p["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the real elements, by backpropagation through time."""
        runs = {way: self._run(way, x, mask, True) for way in "fb"}
        states = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        error = (_sigmoid(states @ self.p["out"] + self.p["bias"]) - y) * mask / max(mask.sum(), 1)
        g = {"out": np.einsum("rt,rth->h", error, states), "bias": np.array([error.sum()])}
        n = self.hidden
        for k, way in enumerate("fb"):
            above = error[:, :, None] * self.p["out"][k * n : (k + 1) * n]
            dz_all = np.zeros((*x.shape[:2], 4 * n), np.float32)
            dh = dc = np.zeros((len(x), n), np.float32)
            g[way + "h"] = np.zeros_like(self.p[way + "h"])
            for t, h, c, i, f, o, new, squashed in reversed(runs[way][1]):
                m = mask[:, t, None]
                dh = dh + above[:, t]
                d_state = m * (dc + dh * o * (1 - squashed**2))
                dz = np.concatenate(
                    [d_state * new * i * (1 - i), d_state * c * f * (1 - f), m * dh * squashed * o * (1 - o), d_state * i * (1 - new**2)],
                    axis=1,
                )
                g[way + "h"] += h.T @ dz
                dz_all[:, t] = dz
                dh, dc = dz @ self.p[way + "h"].T + (1 - m) * dh, d_state * f + (1 - m) * dc
            g[way + "x"] = np.einsum("rtd,rtz->dz", x, dz_all, optimize=True)
            g[way + "c"] = dz_all.sum(axis=(0, 1))
        return g

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01) -> None:
        """Adam over the batches (inputs, mask, labels), in the given order."""
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            for x, mask, y in batches:
                step += 1
                for k, g in self.gradients(x, mask, y).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    size = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                    self.p[k] = (self.p[k] - rate * mean[k] / (1 - 0.9**step) / size).astype(np.float32)
