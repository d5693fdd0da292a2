"""Toxicity: a bidirectional gated recurrent network with attention pooling, written and trained in numpy.

Each word enters as a hashed word vector joined with the mean of its hashed character n-gram vectors.
The network reads windows of ``WINDOW`` words that overlap by half.  A text's score weighs its worst
window and how many windows look bad.  Labels are given per text, so training starts from the windows
whose words occur most in toxic texts, and then from those that the network itself finds worst.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_texts, each_batch, key_type, keyed, per_worker, small_batches
from tidemark.llm.samples import labelled_texts, remainder

WINDOW, STRIDE = 32, 16
WORD_ROWS, CHAR_BITS, WIDTH, HIDDEN = 1 << 15, 16, 8, 8
GRAMS = (4, 5, 6)
# Training texts of each label that the driver receives.
PER_CLASS = 1_500
REMEMBERED = 150_000
FOLDS, HELD_OUT = 5, 0
# Windows that go through the network together.
BLOCK = 512

_words = re.compile(r"\w+").findall


class Features:
    """Table rows of some words: one word row each, and all their character rows end to end."""

    def __init__(self, words: np.ndarray, chars: np.ndarray, lengths: np.ndarray):
        self.words, self.chars, self.lengths = words, chars, lengths
        self.starts = np.cumsum(lengths) - lengths

    @classmethod
    def of(cls, words: list[str]) -> Features:
        """The character rows are those of the n-grams of 4 to 6 bytes of each word with marks at its ends."""
        marked = [b"<<%b>>" % w.encode() for w in words]
        text = np.frombuffer(b"".join(marked) + bytes(GRAMS[-1]), np.uint8).astype(np.uint32)
        owner = np.repeat(np.arange(len(words) + 1), [*map(len, marked), GRAMS[-1]])
        size = len(text) - GRAMS[-1]
        rows, whole = np.zeros((size, len(GRAMS)), np.uint32), np.zeros((size, len(GRAMS)), bool)
        for i, n in enumerate(GRAMS):
            for j in range(n):
                rows[:, i] = rows[:, i] * np.uint32(0x01000193) + text[j:size + j]
            whole[:, i] = owner[:size] == owner[n - 1:size + n - 1]
        rows = (rows * np.uint32(0x9E3779B1)) >> np.uint32(32 - CHAR_BITS)
        return cls(np.array([zlib.crc32(w) % (WORD_ROWS - 1) for w in marked], np.int64), rows[whole].astype(np.int64),
                   np.bincount(owner[:size], whole.sum(1), len(words)).astype(np.int64))

    def take(self, numbers: np.ndarray) -> Features:
        lengths = self.lengths[numbers]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return Features(self.words[numbers], self.chars[np.repeat(self.starts[numbers], lengths) + inside], lengths)


class Vocabulary(dict):
    """Numbers by word in order of appearance; number 0 is the padding."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self) + 1
        return n


def window_numbers(numbers: np.ndarray) -> np.ndarray:
    """All windows of a text, one in each row: the words from every ``STRIDE``-th on, padded with 0."""
    count = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(seed: int = 5) -> dict[str, np.ndarray]:
    """Starting parameters.  ``wx``, ``wh`` and ``b`` hold update gate, reset gate and candidate, for each direction."""
    rng = np.random.default_rng(seed)
    shapes = {"word": (WORD_ROWS, WIDTH), "char": (1 << CHAR_BITS, WIDTH), "wx": (2, 2 * WIDTH, 3 * HIDDEN),
              "wh": (2, HIDDEN, 3 * HIDDEN), "b": (2, 3 * HIDDEN), "wa": (2 * HIDDEN, HIDDEN), "va": (HIDDEN,),
              "wo": (2 * HIDDEN,), "bo": (1,)}
    scale = {"word": 0.05, "char": 0.05, "b": 0, "bo": 0}
    return {k: (rng.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}


def inputs(net: dict, found: Features) -> np.ndarray:
    """Input vectors of words: the word's own and the mean of its character n-grams."""
    means = np.add.reduceat(net["char"][found.chars], found.starts) / found.lengths[:, None].astype(np.float32)
    return np.concatenate([net["word"][found.words], means], 1)


def forward(net: dict, at: np.ndarray, projected: np.ndarray) -> tuple[np.ndarray, dict]:
    """Margins of windows, and what ``backward`` needs.  ``projected[d]`` holds the input part of the gates by word number.

    Arrays are laid out as (step, unit, window), so that every gate is one contiguous block.
    """
    n, steps = at.shape
    states = np.zeros((2, steps + 1, HIDDEN, n), np.float32)
    inner, gates = np.empty((2, steps, 3 * HIDDEN, n), np.float32), []
    for d in (0, 1):
        x = np.ascontiguousarray(projected[d].take(at.T[::1 - 2 * d], 0).transpose(0, 2, 1))
        weights, h = np.ascontiguousarray(net["wh"][d].T), states[d, 0]
        for i in range(steps):
            part, zr, c = np.matmul(weights, h, out=inner[d, i]), x[i, :2 * HIDDEN], x[i, 2 * HIDDEN:]
            zr += part[:2 * HIDDEN]
            zr *= 0.5
            np.tanh(zr, out=zr)
            zr *= 0.5
            zr += 0.5
            c += zr[HIDDEN:] * part[2 * HIDDEN:]
            np.tanh(c, out=c)
            new = np.subtract(h, c, out=states[d, i + 1])
            new *= zr[:HIDDEN]
            new += c
            h = new
        gates.append(x)
    both = np.concatenate([states[0, 1:], states[1, :0:-1]], 1)
    u = np.tanh(net["wa"].T @ both)
    e = np.where((at == 0).T, np.float32(-30), net["va"] @ u)
    e = np.exp(e - e.max(0))
    a = e / e.sum(0)
    pooled = (a[:, None] * both).sum(0)
    return net["wo"] @ pooled + net["bo"], {"states": states, "gates": gates, "inner": inner, "both": both, "u": u, "a": a, "pooled": pooled}


def backward(net: dict, kept: dict, slope: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the parameters, and those of the gates' inputs as (direction, step, unit, window)."""
    both, u, a = kept["both"], kept["u"], kept["a"]
    steps, _, n = both.shape
    grad = {"wo": kept["pooled"] @ slope, "bo": slope.sum(keepdims=True)}
    dpooled = net["wo"][:, None] * slope
    da = (dpooled * both).sum(1)
    de = a * (da - (a * da).sum(0))
    du = de[:, None] * net["va"][:, None] * (1 - u ** 2)
    grad["va"] = np.tensordot(u, de, ([0, 2], [0, 1]))
    grad["wa"] = np.tensordot(both, du, ([0, 2], [0, 2]))
    dboth = a[:, None] * dpooled + net["wa"] @ du
    grad["wh"] = np.zeros_like(net["wh"])
    dx = np.empty((2, steps, 3 * HIDDEN, n), np.float32)
    for d in (0, 1):
        dh = np.zeros((HIDDEN, n), np.float32)
        for i in range(steps - 1, -1, -1):
            t = i if d == 0 else steps - 1 - i
            z, r, c = np.split(kept["gates"][d][i], 3)
            h, inner = kept["states"][d, i], kept["inner"][d, i, 2 * HIDDEN:]
            dh = dh + dboth[t, d * HIDDEN:(d + 1) * HIDDEN]
            dc = dh * (1 - z) * (1 - c ** 2)
            dz = dh * (h - c) * z * (1 - z)
            dr = dc * inner * r * (1 - r)
            dx[d, t] = np.concatenate([dz, dr, dc])
            dinner = np.concatenate([dz, dr, dc * r])
            grad["wh"][d] += h @ dinner.T
            dh = dh * z + net["wh"][d] @ dinner
    return grad, dx


class Trainer:
    """Adam steps on windows of a fixed vocabulary; of the two tables, only the rows in a batch move."""

    def __init__(self, net: dict, found: Features):
        self.net, self.found, self.steps = net, found, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}

    def move(self, name: str, rows: np.ndarray | slice, slope: np.ndarray, rate: float) -> None:
        m, v = self.moments[name]
        m[rows] += 0.1 * (slope - m[rows])
        v[rows] += 0.01 * (slope * slope - v[rows])
        scale = rate / (1 - 0.9 ** self.steps)
        self.net[name][rows] -= (scale * m[rows] / (np.sqrt(v[rows] / (1 - 0.99 ** self.steps)) + 1e-7)).astype(np.float32)

    def move_rows(self, name: str, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        order = np.argsort(rows, kind="stable")
        different, first = np.unique(rows[order], return_index=True)
        self.move(name, different, np.add.reduceat(slopes[order], first), rate)

    def step(self, at: np.ndarray, labels: np.ndarray, rate: float) -> None:
        numbers, where = np.unique(np.concatenate([[0], at.ravel()]), return_inverse=True)  # number 0 stays the padding
        where, found = where[1:].reshape(at.shape), self.found.take(numbers)
        x = inputs(self.net, found)
        projected = [x @ self.net["wx"][d] + self.net["b"][d] for d in (0, 1)]
        margin, kept = forward(self.net, where, projected)
        grad, dx = backward(self.net, kept, ((sigmoid(margin) - labels) / len(labels)).astype(np.float32))
        order = np.argsort(where.T, axis=None, kind="stable")
        flat = where.T.ravel()[order]
        used, first = np.unique(flat, return_index=True)
        total = np.zeros((2, len(numbers), 3 * HIDDEN), np.float32)
        for d in (0, 1):
            total[d, used] = np.add.reduceat(dx[d].transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order], first)
        grad["wx"], grad["b"] = np.einsum("ni,dnj->dij", x, total), total.sum(1)
        dinput = sum(total[d] @ self.net["wx"][d].T for d in (0, 1))
        self.steps += 1
        for name, slope in grad.items():
            self.move(name, slice(None), slope, rate)
        self.move_rows("word", found.words, dinput[:, :WIDTH], rate)
        shares = dinput[:, WIDTH:] / found.lengths[:, None]
        self.move_rows("char", found.chars, np.repeat(shares, found.lengths, 0), rate)


def seen_more(rows: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """For each table row, how much more often toxic texts hold it than others: log odds, shrunk when rare."""
    counts = np.zeros((2, size))
    for found, label in zip(rows, labels):
        counts[label, np.unique(found)] += 1
    totals = np.bincount(labels, minlength=2)[:, None]
    odds = np.log((counts + 0.5) / (totals + 1))
    return ((odds[1] - odds[0]) * counts.sum(0) / (counts.sum(0) + 6)).astype(np.float32)


def margins_of(net: dict, windows: list[np.ndarray], projected: np.ndarray) -> list[np.ndarray]:
    """Margins of all windows of each text."""
    flat = np.concatenate(windows)
    margins = np.concatenate([forward(net, flat[i:i + BLOCK], projected)[0] for i in range(0, len(flat), BLOCK)])
    return np.split(margins, np.cumsum([len(w) for w in windows])[:-1])


def summary(margins: np.ndarray) -> tuple[float, float, float]:
    """What a text's score weighs: a constant, its worst window, and the number of windows that look bad."""
    return 1.0, float(margins.max()), float(np.log(1e-3 + sigmoid(margins).sum()))


def fit_summary(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the summary by Newton's method for logistic regression."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        p = sigmoid(rows @ weights)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, rows.T @ (p - labels) + 0.1 * weights)
    return weights


def train(rows: Iterable[tuple[int, str]], epochs: int = 6) -> dict[str, np.ndarray]:
    """A network from labelled texts, given in a fixed order.  Without both labels it gives every text 0.5."""
    rows = list(rows)
    labels = np.array([label for label, _ in rows], np.int64)
    net = new_network()
    if len(set(labels.tolist())) < 2:
        return net | {"summary": np.zeros(3)}
    vocabulary = Vocabulary()
    texts = [np.fromiter(map(vocabulary.__getitem__, _words(t.lower())), np.int64) for _, t in rows]
    found = Features.of(["", *vocabulary])
    net["word"][:, 0] = seen_more([found.words[t] for t in texts], labels, WORD_ROWS)
    net["char"][:, 0] = seen_more([found.take(np.unique(t)).chars for t in texts], labels, 1 << CHAR_BITS)
    first = inputs(net, found)[:, [0, WIDTH]].sum(1)
    first[0] = 0
    windows = [window_numbers(t) for t in texts]
    suspect = [first[w].clip(0).max(1) for w in windows]
    trainer, rng = Trainer(net, found), np.random.default_rng(11)

    def margins() -> list[np.ndarray]:
        x = inputs(net, found)
        return margins_of(net, windows, [x @ net["wx"][d] + net["b"][d] for d in (0, 1)])

    for epoch in range(epochs):
        if epoch >= epochs // 2:
            suspect = margins()
        at, marks = [], []
        for w, s, label in zip(windows, suspect, labels):
            take = [int(np.argmax(s))] + ([] if label else rng.integers(0, len(w), 2).tolist())
            at.append(w[take])
            marks += [label] * len(take)
        at, marks = np.concatenate(at), np.array(marks, np.float32)
        order = rng.permutation(len(at))
        for i in range(0, len(order), 128):
            trainer.step(at[order[i:i + 128]], marks[order[i:i + 128]], 0.01 if epoch < epochs - 2 else 0.003)
    return net | {"summary": fit_summary(np.array([summary(m) for m in margins()]), labels)}


class Scorer(dict):
    """Scores texts with a trained network.  Gate inputs are worked out once for each different word, in a bounded table."""

    def __init__(self, net: dict[str, np.ndarray]):
        super().__init__()
        self.net = net
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.new, self.projected = [""], np.zeros((2, 1 << 16, 3 * HIDDEN), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self) + 1
        self.new.append(word)
        return n

    def learn(self) -> None:
        """Work out the gate inputs of the words met since the last call."""
        if self.new:
            x, end = inputs(self.net, Features.of(self.new)), len(self) + 1
            while end > self.projected.shape[1]:
                self.projected = np.concatenate([self.projected, np.zeros_like(self.projected)], 1)
            for d in (0, 1):
                self.projected[d, end - len(x):end] = x @ self.net["wx"][d] + self.net["b"][d]
            self.new = []

    def scores(self, texts: list[str]) -> list[float]:
        """The probability of each text; a text without words is one empty window."""
        if len(self) > REMEMBERED:
            self.restart()
        windows = [window_numbers(np.fromiter(map(self.__getitem__, _words(t.lower())), np.int64)) for t in texts]
        self.learn()
        rows = np.array([summary(m) for m in margins_of(self.net, windows, self.projected)]).reshape(-1, 3)
        return sigmoid(rows @ self.net["summary"]).tolist()


def train_toxicity(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", per_class: int = PER_CLASS) -> dict[str, np.ndarray]:
    """A network from at most ``per_class`` labelled documents of each label outside the held-out fold."""
    texts = labelled_texts(documents, labels, key=key, text=text, label=label, parts=FOLDS, held_out=HELD_OUT, per_class=per_class)
    rows = sorted(texts.collect(), key=lambda r: (r["order"], r["label"], r["value"] or ""))
    return train((r["label"], r["value"] or "") for r in rows)


def score_toxicity(documents: DataFrame, net: dict[str, np.ndarray], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, held_out, score`` of each whole text; null counts as the empty text."""
    spark = documents.sparkSession
    small_batches(spark)
    shared, name = spark.sparkContext.broadcast(net), uuid.uuid4().hex

    def work(batch):
        return {"score": pa.array(per_worker(name, lambda: Scorer(shared.value)).scores(as_texts(batch.column("value"))), pa.float64())}

    return (keyed(documents, key, text).mapInArrow(each_batch(work), f"key {key_type(documents, key)}, score double")
            .select(F.col("key").alias(key), (remainder(F.col("key"), FOLDS) == HELD_OUT).alias("held_out"), "score"))
