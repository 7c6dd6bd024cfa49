"""A linear-chain conditional random field over word shapes, in numpy.

The score of a label sequence is the sum of one weight per label and shape feature of
each token and one weight per pair of neighbouring labels.  Sequences are padded to a
batch, so training and decoding take one array step per position, whatever the number
of sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Positions around a token whose shapes are its features.
OFFSETS = (-3, -2, -1, 0, 1, 2, 3)


def _padded(sequences: list[np.ndarray], fill: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(x) for x in sequences])
    out = np.full((len(sequences), int(lengths.max())), fill)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate(sequences)
    return out, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class ChainModel:
    emit: np.ndarray  # (offsets, shapes + 1, labels); the last shape stands for places outside
    step: np.ndarray  # (labels, labels), from row to column

    def _features(self, shapes: np.ndarray) -> np.ndarray:
        outside = self.emit.shape[1] - 1
        reach = max(OFFSETS)
        wide = np.pad(shapes, ((0, 0), (reach, reach)), constant_values=outside)
        return np.stack([wide[:, reach + o : reach + o + shapes.shape[1]] for o in OFFSETS])

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(weights[f] for weights, f in zip(self.emit, features))

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best label sequence (Viterbi) for each sequence of shapes."""
        shapes, lengths = _padded(sequences, self.emit.shape[1] - 1)
        scores = self.scores(self._features(shapes))
        n, size, labels = scores.shape
        back = np.zeros((size, n, labels), np.int8)
        best = scores[:, 0]
        for t in range(1, size):
            ways = best[:, :, None] + self.step
            back[t] = ways.argmax(axis=1)
            # Sequences that have ended keep their scores and point to themselves.
            ended = lengths <= t
            back[t][ended] = np.arange(labels)
            best = np.where(ended[:, None], best, ways.max(axis=1) + scores[:, t])
        path = np.zeros((n, size), np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(size - 1, 0, -1):
            path[:, t - 1] = back[t][np.arange(n), path[:, t]]
        return [p[:length] for p, length in zip(path, lengths)]


def train(shapes: list[np.ndarray], labels: list[np.ndarray], n_shapes: int, n_labels: int, rounds: int = 250, decay: float = 0.002) -> ChainModel:
    """Maximise the likelihood of labelled sequences by gradient steps scaled per weight (AdaGrad)."""
    model = ChainModel(np.zeros((len(OFFSETS), n_shapes + 1, n_labels)), np.zeros((n_labels, n_labels)))
    x, lengths = _padded(shapes, n_shapes)
    y, _ = _padded(labels, 0)
    features = model._features(x)
    n, size = x.shape
    real = np.arange(size) < lengths[:, None]
    gold = np.eye(n_labels)[y] * real[..., None]
    gold_steps = np.zeros_like(model.step)
    np.add.at(gold_steps, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    seen = [np.zeros_like(model.emit), np.zeros_like(model.step)]
    for _ in range(rounds):
        scores = model.scores(features)
        ahead, behind = np.zeros((2, n, size, n_labels))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, size):
            moved = _log_sum(ahead[:, t - 1, :, None] + model.step, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            moved = _log_sum(model.step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], moved, 0)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        pairs = ahead[:, :-1, :, None] + model.step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        slopes = [np.zeros_like(model.emit), gold_steps - (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))]
        for slope, f in zip(slopes[0], features):
            np.add.at(slope, f, gold - expected)
        for weights, slope, past in zip((model.emit, model.step), slopes, seen):
            slope = slope - decay * len(x) * weights
            past += slope**2
            weights += 0.5 * slope / np.sqrt(past + 1e-8)
    return model
