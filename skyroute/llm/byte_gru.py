"""A bidirectional gated recurrent network over bytes, in numpy.

Two networks read a segment of bytes, one from each end.  At every position their states
together give the probability of each class.  Arrays are laid out as time by unit by segment,
so one step moves all segments on by a byte and every operation runs over long rows.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class ByteGru:
    """Probabilities of ``classes`` at every byte, from ``units`` states in either direction."""

    def __init__(self, classes: int, units: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.units = units
        self.params = {}
        for way in ("ahead", "back"):
            by_byte = rng.normal(0, 0.3, (3 * units, 256)).astype(np.float32)
            by_byte[:units] += 1  # states change slowly at first
            self.params[f"{way}_byte"] = by_byte
            self.params[f"{way}_state"] = rng.normal(0, 0.5 / np.sqrt(units), (3 * units, units)).astype(np.float32)
        self.params["out"] = rng.normal(0, 0.1, (classes, 2 * units)).astype(np.float32)
        self.params["bias"] = np.zeros((classes, 1), np.float32)

    def _run(self, way: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states after each byte, read in the given order."""
        u, by_byte, by_state = self.units, self.params[f"{way}_byte"], self.params[f"{way}_state"]
        h = np.zeros((u, codes.shape[1]), np.float32)
        states = np.empty((len(codes), *h.shape), np.float32)
        for t, code in enumerate(codes):
            x = by_byte.take(code, axis=1)
            s = by_state @ h
            gates = x[:2 * u]
            gates += s[:2 * u]
            z, r = np.split(_sigmoid(gates), 2)
            new = s[2 * u:] * r
            new += x[2 * u:]
            new *= 2
            _sigmoid(new)
            new *= 2
            new -= 1
            if keep is not None:
                keep.append((code, h, s, z, r, new))
            h = np.subtract(h, new, out=states[t])
            h *= z
            h += new
        return states

    def _classes(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        u = self.units
        p = self.params["out"][:, :u] @ ahead
        p += self.params["out"][:, u:] @ back
        p += self.params["bias"]
        np.exp(p, out=p)
        p /= p.sum(1, keepdims=True)
        return p

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Class probabilities, time by class by segment, for ``codes`` (time by segment)."""
        return self._classes(self._run("ahead", codes), self._run("back", codes[::-1])[::-1])

    def gradients(self, codes: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        u, kept = self.units, {"ahead": [], "back": []}
        ahead = self._run("ahead", codes, kept["ahead"])
        back = self._run("back", codes[::-1], kept["back"])[::-1]
        p = self._classes(ahead, back)
        segments = np.arange(codes.shape[1])
        loss = -float(np.log(p[:, label, segments] + 1e-9).mean())
        p[:, label, segments] -= 1
        p /= codes.size
        grads = {
            "out": np.concatenate([np.einsum("tcb,tub->cu", p, states) for states in (ahead, back)], 1),
            "bias": p.sum((0, 2))[:, None],
        }
        for way, part, order in (("ahead", slice(0, u), 1), ("back", slice(u, 2 * u), -1)):
            grads |= self._back_through_time(way, (self.params["out"][:, part].T @ p)[::order], kept[way])
        return loss, grads

    def _back_through_time(self, way: str, from_out: np.ndarray, kept: list) -> dict[str, np.ndarray]:
        u, by_state = self.units, self.params[f"{way}_state"]
        d_byte, d_state = np.zeros((256, 3 * u), np.float32), np.zeros_like(by_state)
        dh = np.zeros(from_out.shape[1:], np.float32)
        for t in range(len(kept) - 1, -1, -1):
            code, h, s, z, r, new = kept[t]
            dh = dh + from_out[t]
            d_new = dh * (1 - z) * (1 - new * new)
            d_gates = [dh * (h - new) * z * (1 - z), d_new * s[2 * u:] * r * (1 - r)]
            np.add.at(d_byte, code, np.concatenate([*d_gates, d_new]).T)
            ds = np.concatenate([*d_gates, d_new * r])
            d_state += ds @ h.T
            dh = dh * z + by_state.T @ ds
        return {f"{way}_byte": d_byte.T, f"{way}_state": d_state}

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 0) -> float:
        """Adam over random batches of segments (time by segment); returns the running loss."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        loss = 0.0
        for step in range(1, steps + 1):
            pick = rng.integers(0, codes.shape[1], batch)
            now, grads = self.gradients(codes[:, pick], labels[pick])
            loss = now if step == 1 else 0.95 * loss + 0.05 * now
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.params[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
        return loss
