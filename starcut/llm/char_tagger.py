"""A small tagger of characters: a bidirectional LSTM with CRF transitions, in numpy.

It reads windows of ``WINDOW`` characters at once, many windows side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WINDOW = 128
HIDDEN = 16
#: ASCII characters stand for themselves; all other letters are one input, the rest another.
OTHER_LETTER, OTHER_SIGN, INPUTS = 128, 129, 130


def char_inputs(codes: np.ndarray) -> np.ndarray:
    """Inputs of code points (above 0xBF nearly all are letters)."""
    return np.where(codes < 128, codes, np.where(codes >= 0xC0, OTHER_LETTER, OTHER_SIGN)).astype(np.uint8)


@dataclass
class CharTagger:
    """``weights`` holds, for each direction, input and recurrent weights of the
    four gates; then the output layer, and the scores of tag pairs."""

    tags: int
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, tags: int, rng: np.random.Generator) -> CharTagger:
        new = lambda *shape: (rng.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)
        weights = {name: new(*shape) for way in "fb" for name, shape in (("x" + way, (INPUTS, 4 * HIDDEN)), ("h" + way, (HIDDEN, 4 * HIDDEN)))}
        for way in "fb":
            weights["x" + way][:, :HIDDEN] += 1  # remember by default
        return cls(tags, weights | {"out": new(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32), "pair": np.zeros((tags, tags), np.float32)})

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The most probable tags of each window (rows of ``WINDOW`` inputs)."""
        inputs = windows.T
        emit = np.concatenate([self._read(inputs, "f"), self._read(inputs[::-1], "b")[::-1]], axis=2) @ self.weights["out"] + self.weights["bias"]
        score, back = emit[0], np.empty(emit.shape, np.int8)
        for t in range(1, len(emit)):
            through = score[:, :, None] + self.weights["pair"]
            back[t] = through.argmax(axis=1)
            score = through.max(axis=1) + emit[t]
        path = np.empty(inputs.shape, np.int8)
        path[-1], rows = score.argmax(axis=1), np.arange(inputs.shape[1])
        for t in range(len(emit) - 1, 0, -1):
            path[t - 1] = back[t][rows, path[t]]
        return path.T

    def _read(self, inputs: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states along the first axis; ``keep`` collects what training needs."""
        x, w = self.weights["x" + way], self.weights["h" + way]
        h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        c, out = h, np.empty((*inputs.shape, HIDDEN), np.float32)
        for t, ids in enumerate(inputs):
            gates = h @ w + x[ids]
            sigmoid = 1 / (1 + np.exp(-gates[:, :3 * HIDDEN]))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, c = c, c * sigmoid[:, :HIDDEN] + new * sigmoid[:, HIDDEN:2 * HIDDEN]
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((h, before, sigmoid, new, squashed))
            out[t] = h = squashed * sigmoid[:, 2 * HIDDEN:]
        return out

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log probability of the true tags."""
        inputs, truth, kept = windows.T, tags.T, {"f": [], "b": []}
        states = np.concatenate([self._read(inputs, "f", kept["f"]), self._read(inputs[::-1], "b", kept["b"])[::-1]], axis=2)
        error, pair = self._crf_error(states @ self.weights["out"] + self.weights["bias"], truth)
        error, n = error / inputs.shape[1], states.shape[2]
        out = {"pair": pair / inputs.shape[1], "out": states.reshape(-1, n).T @ error.reshape(-1, self.tags), "bias": error.sum(axis=(0, 1))}
        back = error @ self.weights["out"].T
        return out | self._through_time(inputs, back[:, :, :HIDDEN], kept["f"], "f") | self._through_time(inputs[::-1], back[::-1, :, HIDDEN:], kept["b"], "b")

    def _crf_error(self, emit: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus true tags, and tag pairs, by the forward-backward sums."""
        pair, n = np.exp(self.weights["pair"]), len(emit)
        local = np.exp(emit - emit.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(local), np.empty_like(local)
        ahead[0], behind[-1] = local[0] / local[0].sum(axis=1, keepdims=True), 1
        for t in range(1, n):
            ahead[t] = (ahead[t - 1] @ pair) * local[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(n - 2, -1, -1):
            behind[t] = (behind[t + 1] * local[t + 1]) @ pair.T
            behind[t] /= behind[t].sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(axis=2, keepdims=True)
        joint = ahead[:-1, :, :, None] * pair * (behind[1:] * local[1:])[:, :, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        seen = np.bincount((truth[:-1].astype(int) * self.tags + truth[1:]).ravel(), minlength=self.tags**2).reshape(self.tags, self.tags)
        return chance - np.eye(self.tags, dtype=np.float32)[truth], joint.sum(axis=(0, 1)) - seen

    def _through_time(self, inputs: np.ndarray, back: np.ndarray, kept: list, way: str) -> dict[str, np.ndarray]:
        w = self.weights["h" + way]
        dx, dw = np.zeros_like(self.weights["x" + way]), np.zeros_like(w)
        dh = dc = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            h, before, sigmoid, new, squashed = kept[t]
            forget, write, show = sigmoid[:, :HIDDEN], sigmoid[:, HIDDEN:2 * HIDDEN], sigmoid[:, 2 * HIDDEN:]
            dh = dh + back[t]
            dc = dc + dh * show * (1 - squashed**2)
            slopes = np.concatenate([dc * before, dc * new, dh * squashed], axis=1) * sigmoid * (1 - sigmoid)
            gates = np.concatenate([slopes, dc * write * (1 - new**2)], axis=1)
            dw += h.T @ gates
            np.add.at(dx, inputs[t], gates)
            dh, dc = gates @ w.T, dc * forget
        return {"x" + way: dx, "h" + way: dw}


def train_tagger(windows: np.ndarray, tags: np.ndarray, n_tags: int, epochs: int, batch: int = 64, rate: float = 0.01, seed: int = 5) -> CharTagger:
    """Fit a tagger to windows and their tags (Adam, with a falling step size)."""
    rng = np.random.default_rng(seed)
    model = CharTagger.fresh(n_tags, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    steps, step = epochs * -(-len(windows) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            step += 1
            rows = order[start:start + batch]
            for k, g in model.gradients(windows[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.005 * (g * g - square[k])
                size = rate * (1 - 0.95 * step / steps)
                model.weights[k] -= (size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.995**step)) + 1e-6)).astype(np.float32)
    return model
