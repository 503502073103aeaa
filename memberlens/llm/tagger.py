"""A character tagger in numpy: a bidirectional LSTM with CRF transitions.

It works on windows of equal length in batches, so each time step is one matrix
product for all windows.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 129


def character_ids(points: np.ndarray) -> np.ndarray:
    """ASCII characters keep their code; all others share one id."""
    return np.minimum(points, CHARACTERS - 1).astype(np.int16)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    """log(sum(exp(x)))"""
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Labels every character of a window."""

    def __init__(self, labels: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        self.hidden = hidden
        self.weights = {"out": small(2 * hidden, labels), "bias": np.zeros(labels, np.float32),
                        "steps": np.zeros((labels, labels), np.float32)}
        for side in ("right", "left"):
            self.weights[f"in {side}"] = small(CHARACTERS, 4 * hidden)
            self.weights[f"in {side}"][:, hidden:2 * hidden] += 1  # remember at first
            self.weights[f"back {side}"] = small(hidden, 4 * hidden)

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states along the windows, and what the gradient needs of each step."""
        n, h = self.hidden, np.zeros((len(x), self.hidden), np.float32)
        cell, states, kept = h, np.empty((*x.shape, n), np.float32), []
        for t in range(x.shape[1]):
            z = self.weights[f"in {side}"][x[:, t]] + h @ self.weights[f"back {side}"]
            gates, new = _squash(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            take, keep, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            before, cell = cell, keep * cell + take * new
            shown = np.tanh(cell)
            kept.append((h, before, take, keep, show, new, shown))
            h = show * shown
            states[:, t] = h
        return states, kept

    def _learn(self, x: np.ndarray, side: str, kept: list, error: np.ndarray, grads: dict) -> None:
        """Add the gradients of one direction, given the error of its states."""
        back = self.weights[f"back {side}"]
        into, again = np.zeros_like(self.weights[f"in {side}"]), np.zeros_like(back)
        dh = dc = np.zeros((len(x), self.hidden), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            h, before, take, keep, show, new, shown = kept[t]
            dh = dh + error[:, t]
            dc = dc + dh * show * (1 - shown**2)
            dz = np.hstack([dc * new * take * (1 - take), dc * before * keep * (1 - keep),
                            dh * shown * show * (1 - show), dc * take * (1 - new**2)])
            np.add.at(into, x[:, t], dz)
            again += h.T @ dz
            dh, dc = dz @ back.T, dc * keep
        grads[f"in {side}"], grads[f"back {side}"] = into, again

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        right, kept_right = self._read(x, "right")
        left, kept_left = self._read(x[:, ::-1], "left")
        states = np.concatenate([right, left[:, ::-1]], 2)
        return states @ self.weights["out"] + self.weights["bias"], states, kept_right, kept_left

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the label sequences."""
        scores, states, kept_right, kept_left = self._scores(x)
        steps, length, n = self.weights["steps"], x.shape[1], len(x)
        forward, behind = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            forward[:, t] = scores[:, t] + _total(forward[:, t - 1, :, None] + steps, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _total(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        whole = _total(forward[:, -1], 1)
        error = np.exp(forward + behind - whole[:, None, None])
        moves = np.zeros_like(steps)
        for t in range(1, length):
            moves += np.exp(forward[:, t - 1, :, None] + steps + (scores[:, t] + behind[:, t] - whole[:, None])[:, None]).sum(0)
        np.add.at(moves, (y[:, :-1], y[:, 1:]), -1)
        error[np.arange(n)[:, None], np.arange(length), y] -= 1
        error /= n
        grads = {"steps": moves / n, "bias": error.sum((0, 1)), "out": np.einsum("nth,ntl->hl", states, error)}
        of_states = error @ self.weights["out"].T
        self._learn(x, "right", kept_right, of_states[..., :self.hidden], grads)
        self._learn(x[:, ::-1], "left", kept_left, of_states[:, ::-1, self.hidden:], grads)
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, passes: int = 10, batch: int = 64, rate: float = 0.02) -> Tagger:
        """Adam over shuffled batches; the same windows give the same model."""
        rng, step = np.random.default_rng(1), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(passes):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                step += 1
                chosen = order[at:at + batch]
                for k, g in self._gradients(x[chosen], y[chosen]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each window (Viterbi)."""
        scores, steps = self._scores(x)[0], self.weights["steps"]
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, x.shape[1]):
            reach = best[:, :, None] + steps
            back[:, t] = reach.argmax(1)
            best = reach.max(1) + scores[:, t]
        labels, rows = np.empty(x.shape, np.int8), np.arange(len(x))
        labels[:, -1] = best.argmax(1)
        for t in range(x.shape[1] - 1, 0, -1):
            labels[:, t - 1] = back[rows, t, labels[:, t]]
        return labels
