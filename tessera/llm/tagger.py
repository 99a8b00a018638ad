"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

import numpy as np

SYMBOLS = 129


def symbols(text: str) -> np.ndarray:
    """ASCII characters by code; all others are one symbol."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), SYMBOLS - 1).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Labels every character of windows of one length."""

    def __init__(self, labels: int, width: int = 8, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.weights = {"embed": normal(SYMBOLS, width) * 4, "out": normal(2 * hidden, labels), "bias": np.zeros(labels, np.float32), "move": np.zeros((labels, labels), np.float32)}
        for side in "fb":
            bias = np.zeros(4 * hidden, np.float32)
            bias[hidden : 2 * hidden] = 1  # remember at first
            self.weights |= {f"{side}_in": normal(width, 4 * hidden), f"{side}_state": normal(hidden, 4 * hidden), f"{side}_bias": bias}

    def _run(self, given: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction and what training needs; ``given`` holds (steps, windows, width)."""
        w, h = self.weights, self.hidden
        fed = given @ w[f"{side}_in"] + w[f"{side}_bias"]
        state = cell = np.zeros((given.shape[1], h), np.float32)
        states, trace = np.empty((*given.shape[:2], h), np.float32), []
        for t in range(len(given)):
            gates = fed[t] + state @ w[f"{side}_state"]
            opened = _sigmoid(gates[:, : 3 * h])
            new, old, before = np.tanh(gates[:, 3 * h :]), cell, state
            cell = opened[:, h : 2 * h] * old + opened[:, :h] * new
            shown = np.tanh(cell)
            state = states[t] = opened[:, 2 * h :] * shown
            trace.append((opened, new, old, before, shown))
        return states, trace

    def _states(self, x: np.ndarray, side: str) -> np.ndarray:
        """The hidden states that ``_run`` gives, as (steps, hidden, windows), which is faster to compute."""
        w, h, width = self.weights, self.hidden, self.weights["embed"].shape[1]
        # A logistic function is a hyperbolic tangent of half the argument, so one call serves all gates.
        weights = np.concatenate((w[f"{side}_in"], w[f"{side}_bias"][None], w[f"{side}_state"])).T.copy()
        weights[: 3 * h] *= 0.5
        embed, given = w["embed"].T.copy(), np.zeros((width + 1 + h, x.shape[1]), np.float32)
        given[width] = 1
        cell, states = np.zeros((h, x.shape[1]), np.float32), np.empty((len(x), h, x.shape[1]), np.float32)
        for t in range(len(x)):
            given[:width] = embed[:, x[t]]
            gates = weights @ given
            np.tanh(gates, out=gates)
            gates[: 3 * h] *= 0.5
            gates[: 3 * h] += 0.5
            cell = gates[h : 2 * h] * cell + gates[:h] * gates[3 * h :]
            np.multiply(gates[2 * h : 3 * h], np.tanh(cell), out=states[t])
            given[width + 1 :] = states[t]
        return states

    def scores(self, windows: np.ndarray, low: int = 0, high: int | None = None) -> np.ndarray:
        """Label scores of the characters from ``low`` to ``high`` of every window: (windows, steps, labels).

        They depend on all characters of the window, but each direction stops at the last one that is asked for.
        """
        x, high = np.ascontiguousarray(windows.T), windows.shape[1] if high is None else high
        both = np.concatenate((self._states(x[:high], "f")[low:], self._states(x[low:][::-1], "b")[::-1][: high - low]), axis=1)
        return (self.weights["out"].T @ both + self.weights["bias"][:, None]).transpose(2, 0, 1)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, h, x, y = self.weights, self.hidden, windows.T, labels.T
        given = w["embed"][x]
        forward, trace_f = self._run(given, "f")
        backward, trace_b = self._run(given[::-1], "b")
        both = np.concatenate((forward, backward[::-1]), axis=2)
        scores = both @ w["out"] + w["bias"]
        # The CRF's expected labels and transitions, less the given ones.
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, len(x)):
            ahead.append(scores[t] + _log_sum(ahead[-1][:, :, None] + w["move"], 1))
            behind.append(_log_sum(w["move"] + (scores[-t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = _log_sum(ahead[-1], 1)
        off = np.exp(ahead + behind - total[:, None])
        steps = np.exp(ahead[:-1, :, :, None] + w["move"] + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.add.at(steps, (y[:-1], y[1:]), -1)
        off -= np.eye(off.shape[2], dtype=np.float32)[y]
        grads = {"move": steps, "out": np.einsum("tnh,tnl->hl", both, off), "bias": off.sum(axis=(0, 1)), "embed": np.zeros_like(w["embed"])}
        back = off @ w["out"].T
        for side, fed, trace, flow in (("f", given, trace_f, back[:, :, :h]), ("b", given[::-1], trace_b, back[::-1, :, h:])):
            inputs = np.empty((*x.shape, 4 * h), np.float32)
            later = later_cell = np.zeros((x.shape[1], h), np.float32)
            recurrent = np.zeros_like(w[f"{side}_state"])
            for t in range(len(x) - 1, -1, -1):
                opened, new, old, before, shown = trace[t]
                state = flow[t] + later
                cell = later_cell + state * opened[:, 2 * h :] * (1 - shown**2)
                gates = np.concatenate((cell * new, cell * old, state * shown), axis=1) * opened * (1 - opened)
                inputs[t] = np.concatenate((gates, cell * opened[:, :h] * (1 - new**2)), axis=1)
                recurrent += before.T @ inputs[t]
                later, later_cell = inputs[t] @ w[f"{side}_state"].T, cell * opened[:, h : 2 * h]
            grads |= {f"{side}_in": np.einsum("tnd,tng->dg", fed, inputs), f"{side}_state": recurrent, f"{side}_bias": inputs.sum(axis=(0, 1))}
            np.add.at(grads["embed"], x if side == "f" else x[::-1], inputs @ w[f"{side}_in"].T)
        return {k: (g / x.shape[1]).astype(np.float32) for k, g in grads.items()}

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Train with Adam on random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            for k, g in self._gradients(windows[chosen], labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def surely_first(self, scores: np.ndarray) -> np.ndarray:
        """Where the first label lies on the likeliest path whatever the labels beside it."""
        move = self.weights["move"]
        gain = (move - move[:, :1]).max(axis=0) + (move - move[:1]).max(axis=1)
        return (scores[..., :1] - scores[..., 1:] > gain[1:]).all(axis=-1)

    def total(self, scores: np.ndarray, labels: np.ndarray) -> float:
        """The score of one label sequence: the logarithm of its likelihood, up to a constant."""
        return float(scores[np.arange(len(labels)), labels].sum() + self.weights["move"][labels[:-1], labels[1:]].sum())

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest label sequences for stretches of text of one length, given as (..., steps, labels)."""
        rows = np.moveaxis(scores, -2, 0)
        best, came = rows[0], []
        for row in rows[1:]:
            ways = best[..., None] + self.weights["move"]
            came.append(ways.argmax(axis=-2))
            best = ways.max(axis=-2) + row
        path = [best.argmax(axis=-1)]
        for step in reversed(came):
            path.append(np.take_along_axis(step, path[-1][..., None], axis=-1)[..., 0])
        return np.stack(path[::-1], axis=-1)
