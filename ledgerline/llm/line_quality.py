"""Document quality from a conditional random field over lines.

A linear-chain CRF labels every line of a text good or bad, looking at the line
and its neighbours.  A document's score is the mean probability of its lines to
be good, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>~^_=+{}[]\\@"
MARKS = b"!?"
DIGITS = b"0123456789"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
N_FEATURES = 10
TRAINING_DOCS = 4000
CHAIN_LINES = 64
_STEPS = 150
_RATE = 0.1
_PULL = 1e-3
# Lines scored together, those counted that only fill up shorter texts.
_GRID_CELLS = 1 << 16


def line_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of a UTF-8 text, and the lines' lengths in bytes.

    A null or empty text is one empty line.
    """
    lines = (text or b"").split(b"\n")
    seen: set[bytes] = set()

    def features(line: bytes) -> tuple[float, ...]:
        words = line.split()
        n_bytes, n_words = len(line) or 1, len(words) or 1

        def share(kind: bytes) -> float:
            return (len(line) - len(line.translate(None, kind))) / n_bytes

        repeated = bool(words) and line in seen
        seen.add(line)
        return (np.log1p(len(words)), len(b"".join(words)) / n_words, len(set(words)) / n_words,
                sum(map(bytes.__eq__, words, words[1:])) / n_words,
                share(SYMBOLS), share(MARKS), share(DIGITS), share(CAPITALS),
                float(repeated), float(not words))

    rows = np.fromiter(map(features, lines), np.dtype((float, N_FEATURES)), len(lines))
    lengths = np.fromiter(map(len, lines), float, len(lines))
    return rows, lengths + (lengths.sum() == 0)


@dataclass(frozen=True)
class LineModel:
    """Trained CRF: feature scaling, weights of "good" over "bad", transitions."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -5, 5)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Each line's log-odds to be good by itself: ``inputs`` times the weights,
        without ever holding the inputs."""
        own, before, after = (self.scaled(features) @ self.weights[:-1].reshape(3, -1).T).T
        own = own + self.weights[-1]
        own[1:] += before[:-1]
        own[:-1] += after[1:]
        return own

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Scaled features of each line, the line before, the line after, and 1."""
        x = self.scaled(features)
        none = np.zeros((1, x.shape[1]))
        return np.hstack([x, np.vstack([none, x[:-1]]), np.vstack([x[1:], none]),
                          np.ones((len(x), 1))])


def _grid(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lines, text after text, as one row per text, and which places
    of the grid they fill.  ``n`` are the texts' line counts."""
    filled = np.arange(n.max(initial=0))[None, :] < n[:, None]
    grid = np.zeros(filled.shape)
    grid[filled] = rows
    return grid, filled


def marginals(emissions: np.ndarray, n: np.ndarray, moves: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once, sorted by falling length ``n``.

    ``emissions[i, t]`` is the log-odds of line ``t`` to be good by itself and
    ``moves[a, b]`` the score of label ``b`` after ``a``.  Returns each line's
    probability to be good, and the expected number of moves of each kind.
    """
    docs, steps = emissions.shape
    own = np.stack([np.zeros_like(emissions), emissions], axis=2)
    active = np.searchsorted(-n, -np.arange(steps), side="left")
    forward, backward = np.zeros((docs, steps, 2)), np.zeros((docs, steps, 2))
    forward[:, :1] = own[:, :1]
    for t in range(1, steps):
        k = active[t]
        forward[:k, t] = own[:k, t] + np.logaddexp(
            forward[:k, t - 1, :1] + moves[0], forward[:k, t - 1, 1:] + moves[1])
    for t in range(steps - 2, -1, -1):
        k = active[t + 1]
        after = own[:k, t + 1] + backward[:k, t + 1]
        backward[:k, t] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
    both = forward + backward
    total = np.logaddexp(both[..., 0], both[..., 1])
    inside = np.arange(steps - 1)[None, :] < n[:, None] - 1
    joint = (forward[:, :-1, :, None] + moves + (own + backward)[:, 1:, None, :]
             - total[:, :1, None, None])
    pairs = np.exp(np.where(inside[..., None, None], joint, -np.inf)).sum(axis=(0, 1))
    return np.exp(both[..., 1] - total), pairs


def fit_line_model(texts: list[bytes | None], good: list[int]) -> LineModel:
    """Train on texts of known quality; every line takes the label of its text.

    Maximises the mean log-likelihood per line by gradient ascent (Adam), with a
    small pull of all weights towards zero.  Chains longer than ``CHAIN_LINES``
    are cut for training.
    """
    features = [line_features(text)[0] for text in texts]
    stacked = np.vstack(features)
    model = LineModel(stacked.mean(axis=0), stacked.std(axis=0) + 1e-6,
                      np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    chains = [(part, label) for rows, label in zip(features, good)
              for part in np.split(model.inputs(rows), range(CHAIN_LINES, len(rows), CHAIN_LINES))]
    chains.sort(key=lambda chain: -len(chain[0]))
    x, n = np.vstack([part for part, _ in chains]), np.array([len(part) for part, _ in chains])
    label = np.array([label for _, label in chains])
    wanted = np.repeat(label, n)
    seen = np.diag(np.bincount(label, n - 1, minlength=2))
    theta = np.zeros(len(model.weights) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, _STEPS + 1):
        emissions, filled = _grid(x @ theta[:-4], n)
        p, pairs = marginals(emissions, n, theta[-4:].reshape(2, 2))
        slope = np.concatenate([(wanted - p[filled]) @ x, (seen - pairs).ravel()]) / len(x)
        slope -= _PULL * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(model.centre, model.scale, theta[:-4], theta[-4:].reshape(2, 2))


def score_texts(texts: list[bytes | None], model: LineModel) -> np.ndarray:
    """The quality of each text, from 0 to 1.

    Texts of similar length are scored together, so that memory follows the number
    of their lines, whatever the longest text.
    """
    lines = []
    for text in texts:
        features, lengths = line_features(text)
        lines.append((model.emissions(features), lengths))
    order = np.argsort([-len(lengths) for _, lengths in lines], kind="stable")
    scores, start = np.zeros(len(texts)), 0
    while start < len(texts):
        longest = len(lines[order[start]][1])
        group = order[start:start + max(1, _GRID_CELLS // longest)]
        n = np.array([len(lines[i][1]) for i in group])
        emissions, _ = _grid(np.concatenate([lines[i][0] for i in group]), n)
        weights, _ = _grid(np.concatenate([lines[i][1] for i in group]), n)
        good, _ = marginals(emissions, n, model.moves)
        scores[group] = (good * weights).sum(axis=1) / weights.sum(axis=1)
        start += len(group)
    # Rounded, so that a text without evidence scores exactly one half.
    return np.clip(scores.round(12), 0, 1)


def train_line_model(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> LineModel:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without either
    are left out.  The sample is all that reaches the driver.  Without any labelled
    document nothing is learnt, and the model gives every text 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").collect()
    if not rows:
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES),
                         np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    rows.sort(key=lambda row: (row.doc_id, row.quality))
    return fit_line_model([(row.text or "").encode() for row in rows], [row.quality for row in rows])


_TOGETHER = 256


def quality_score(text: Column, model: LineModel) -> Column:
    """Column with the quality of ``text`` (double, 0 to 1); null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        rows = texts.cast(pa.binary())
        parts = [score_texts(rows[i:i + _TOGETHER].to_pylist(), model)
                 for i in range(0, len(rows), _TOGETHER)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return scores(text)


def keep_good(docs: DataFrame, model: LineModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, that score at least ``threshold``."""
    return docs.where(quality_score(F.col("text"), model) >= threshold)
