"""Toxicity scores from a bidirectional gated recurrent network.

The network reads a text word by word in overlapping windows. Each word comes
as two numbers: how much more often toxic documents hold the word, and the
same for the most telling run of characters in it, which catches inflected
and invented forms that no training document held. Attention pools the states of both directions into one score
for each window; a document's score is that of its worst window.

Training runs in numpy on a bounded sample of labelled documents. Scoring runs
on the executors and reads every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.wordscan import powers, slices

WINDOW = 32
STEP = 16
HIDDEN = 8
INPUTS = 3
TABLE_BITS = 20
RUN_LENGTHS = (4, 5, 6)
FOLDS = 3
PRIOR_DOCUMENTS = 10.0
CHUNK_CHARS = 100_000

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0x2C1B3C6D], np.uint32)

def _places(hashes: np.ndarray) -> list[np.ndarray]:
    """Two places in the table for each hash; a feature counts as telling only where both say so."""
    hashes = hashes ^ (hashes >> np.uint32(15))
    return [hashes * factor >> np.uint32(32 - TABLE_BITS) for factor in _MULTIPLIERS[:2]]


@dataclass
class Words:
    """The words of some texts: runs of letters in lower case, as hashes."""

    words: list[np.ndarray]  # the two table places of each word
    runs: list[list[np.ndarray]]  # for each run length, the same of each run of characters
    inside: list[np.ndarray]  # where those runs start
    starts: np.ndarray  # where each word starts
    length: int  # characters read
    counts: np.ndarray  # words of each text


def read_words(texts: list[str]) -> Words:
    """Hash the words, and the runs of characters in them, of several texts."""
    joined = " " + " ".join(text.lower() for text in texts) + " " * (max(RUN_LENGTHS) + 1)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    letter = (codes >= 97) & (codes <= 122) | (codes > 191)
    codes = np.where(letter, codes, 32).astype(np.uint32)
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    n = len(codes)
    power, inverse = powers(n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power)])
    words = (sums[ends] - sums[starts]) * inverse[starts]
    # A run may start or end with the break beside a word, but hold none within.
    breaks = np.concatenate([[0], np.cumsum(~letter, dtype=np.int32)])
    m, runs, inside = n - max(RUN_LENGTHS), [], []
    hashes = np.zeros(m, np.uint32)
    for i in range(max(RUN_LENGTHS)):
        hashes += codes[i:m + i] * _MULTIPLIERS[i]
        if i + 1 in RUN_LENGTHS:
            inside.append(np.flatnonzero(breaks[i:m + i] == breaks[1:m + 1]))
            runs.append(_places(hashes[inside[-1]] + np.uint32(i)))
    lengths = np.array([len(text.lower()) + 1 for text in texts])
    at = np.searchsorted(starts, 1 + np.concatenate([[0], np.cumsum(lengths)]))
    return Words(_places((words >> np.uint64(32)).astype(np.uint32)), runs, inside, starts, n, np.diff(at))


class Lexicon:
    """In how many toxic and clean documents each word and run of characters occurs."""

    def __init__(self) -> None:
        self.counts = np.zeros((2, 2, 2, 1 << TABLE_BITS), np.float32)  # label, kind, place, cell
        self.documents = np.zeros(2)

    def add(self, words: Words, label: int) -> None:
        self.documents[label] += 1
        for kind, found in enumerate(([words.words], words.runs)):
            for which in range(2):
                places = np.concatenate([places[which] for places in found])
                self.counts[label, kind, which][places] += 1  # once for each place, however often it comes

    def weights(self) -> np.ndarray:
        """Log odds of toxicity, drawn to 0 where few documents speak: kind, place, cell."""
        share = (self.documents[1] + 1) / (self.documents.sum() + 2)
        odds = (self.counts[1] + PRIOR_DOCUMENTS * share) / (self.counts[0] + PRIOR_DOCUMENTS * (1 - share))
        return (np.log(odds) - np.log(share / (1 - share))).astype(np.float32)


def features(words: Words, weights: np.ndarray) -> np.ndarray:
    """Network inputs: a column for each word, then one that pads short windows."""
    out = np.zeros((INPUTS, len(words.starts) + 1), np.float32)
    out[-1, -1] = 1
    if len(words.starts):
        look = lambda kind, places: np.minimum(*(weights[kind, i][places[i]] for i in range(2)))
        out[0, :-1] = look(0, words.words)
        most = np.full(words.length, -9, np.float32)
        for inside, places in zip(words.inside, words.runs):
            most[inside] = np.maximum(most[inside], look(1, places))
        most = np.maximum.reduceat(most, words.starts - 1)  # the break before a word belongs to it
        out[1, :-1] = np.where(most == -9, 0, most)
    return out


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all overlapping windows, a column each, and each one's text.

    The row after the last word's pads windows that have fewer words.
    """
    number = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    at = nth * STEP + np.arange(WINDOW)[:, None]
    begin = np.cumsum(counts) - counts
    return np.where(at < counts[text], begin[text] + at, counts.sum()), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """A GRU in each direction, attention over their states, and one output.

    Arrays hold a column for each window, so that every operation runs along
    many windows at once.
    """

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        size = lambda *shape: draw(0, shape[-1] ** -0.5, shape).astype(np.float32)
        self.p = {"attend": size(2 * HIDDEN), "out": size(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": 0.5 * size(3 * HIDDEN, INPUTS), f"state_{way}": size(3 * HIDDEN, HIDDEN),
                       f"bias_{way}": np.zeros(3 * HIDDEN, np.float32)}

    def states(self, inputs: np.ndarray, at: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """The state after each word of each window: words, hidden, windows. ``steps`` keeps what training needs."""
        into, recurrent, bias = (self.p[f"{k}_{way}"] for k in ("in", "state", "bias"))
        out = np.empty((WINDOW, HIDDEN, at.shape[1]), np.float32)
        h = np.zeros(out.shape[1:], np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            x = into @ inputs[:, at[t]] + bias[:, None]
            s = recurrent @ h
            gates = _sigmoid(x[:2 * HIDDEN] + s[:2 * HIDDEN])
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(x[2 * HIDDEN:] + reset * s[2 * HIDDEN:])
            if steps is not None:
                steps.append((t, h, keep, reset, new, s[2 * HIDDEN:]))
            h = new + keep * (h - new)
            out[t] = h
        return out

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled state and logit of each window."""
        attention = self.p["attend"] @ states
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (states * attention[:, None]).sum(axis=0)
        return attention, pooled, self.p["out"] @ pooled + self.p["bias"]

    def logits(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The score of each window, before the logistic function."""
        parts = [at[:, i:i + 1024] for i in range(0, at.shape[1], 1024)]
        return np.concatenate([self.pool(np.concatenate(
            [self.states(inputs, part, way) for way in "fb"], axis=1))[2] for part in parts])

    def gradients(self, inputs: np.ndarray, at: np.ndarray, labels: np.ndarray,
                  weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss over some windows."""
        steps = {way: [] for way in "fb"}
        states = np.concatenate([self.states(inputs, at, way, steps[way]) for way in "fb"], axis=1)
        attention, pooled, logit = self.pool(states)
        d_logit = ((_sigmoid(logit) - labels) * weight / len(labels)).astype(np.float32)
        grad = {"out": pooled @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = self.p["out"][:, None] * d_logit
        d_weight = (states * d_pooled).sum(axis=1)
        d_attention = attention * (d_weight - (attention * d_weight).sum(axis=0))
        grad["attend"] = (states * d_attention[:, None]).sum(axis=(0, 2))
        d_states = attention[:, None] * d_pooled + d_attention[:, None] * self.p["attend"][:, None]
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            recurrent = self.p[f"state_{way}"]
            grad |= {f"{k}_{way}": np.zeros_like(self.p[f"{k}_{way}"]) for k in ("in", "state", "bias")}
            d_h = np.zeros((HIDDEN, len(labels)), np.float32)
            for t, h, keep, reset, new, s in reversed(steps[way]):
                d_h = d_h + d_states[t, part]
                d_new = d_h * (1 - keep) * (1 - new * new)
                d_gates = [d_h * (h - new) * keep * (1 - keep), d_new * s * reset * (1 - reset)]
                d_x, d_s = np.concatenate([*d_gates, d_new]), np.concatenate([*d_gates, d_new * reset])
                grad[f"in_{way}"] += d_x @ inputs[:, at[t]].T
                grad[f"bias_{way}"] += d_x.sum(axis=1)
                grad[f"state_{way}"] += d_s @ h.T
                d_h = d_h * keep + recurrent.T @ d_s
        return grad


def fit(texts: list[str], labels: list[int], toxic_weight: float = 1.0, rounds: int = 8, batches: int = 60,
        batch: int = 256, seed: int = 1) -> tuple[np.ndarray, Network]:
    """Train on whole texts and their 0/1 labels; returns the word weights and the network.

    Word weights for training come from the other folds' documents, so the
    network learns how far to trust words that it scores later. Each round
    takes the worst window of every document as the network sees it then,
    and runs a fixed number of steps on them. ``toxic_weight`` scales toxic
    documents to their true share where the sample holds more of them.
    """
    label = np.array(labels, np.float32)
    lexicons = [Lexicon() for _ in range(FOLDS)]
    for i, text in enumerate(texts):
        lexicons[i % FOLDS].add(read_words([text]), labels[i])
    total = Lexicon()
    total.counts, total.documents = (sum(getattr(x, k) for x in lexicons) for k in ("counts", "documents"))
    columns: list[np.ndarray] = [np.empty((INPUTS, 0))] * len(texts)
    for fold, own in enumerate(lexicons):
        own.counts, own.documents = total.counts - own.counts, total.documents - own.documents
        weights, own.counts = own.weights(), total.counts[:0]
        for i in range(fold, len(texts), FOLDS):
            columns[i] = features(read_words([texts[i]]), weights)[:, :-1]
    pad = np.eye(INPUTS, dtype=np.float32)[:, -1:]
    inputs = np.concatenate([*columns, pad], axis=1).astype(np.float32)
    at, text = windows(np.array([x.shape[1] for x in columns], np.int64))
    first = np.concatenate([[0], np.flatnonzero(np.diff(text)) + 1]).astype(np.int64)
    network, random = Network(seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    step = 0
    score = inputs[:2].max(axis=0)[at].max(axis=0)
    for _ in range(rounds if 0 < label.sum() < len(label) else 0):
        worst = np.lexsort((score, text))[np.append(first[1:], len(text)) - 1]
        for _ in range(batches):
            some = random.integers(0, len(texts), batch)
            weight = np.where(label[some] == 1, toxic_weight, 1).astype(np.float32)
            step += 1
            for k, g in network.gradients(inputs, at[:, worst[some]], label[some], weight).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                rate = 0.02 * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                network.p[k] = network.p[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-7)
        score = network.logits(inputs, at)
    if not 0 < label.sum() < len(label):  # one class or no row: every text gets that class's score
        network.p["out"][:] = 0
        network.p["bias"][:] = 5 if len(label) and label.all() else -5
    return total.weights(), network


def score(texts: list[str], weights: np.ndarray, network: Network) -> np.ndarray:
    """The score of each text: 0 to 1, its worst window's."""
    out, start = [], 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= CHUNK_CHARS):
            size += len(texts[end])
            end += 1
        words = read_words(texts[start:end])
        at, text = windows(words.counts)
        logits = network.logits(features(words, weights), at)
        out.append(np.maximum.reduceat(logits, np.searchsorted(text, np.arange(end - start))))
        start = end
    return _sigmoid(np.concatenate(out).astype(np.float64)) if out else np.empty(0)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> tuple[np.ndarray, Network]:
    """Fit on at most ``sample`` toxic and ``sample`` clean labelled documents that are not held out.

    The sample takes the documents whose hashed ids are smallest, so it does
    not depend on the tables' order. Labels other than 0 and 1 and null texts
    are left out.
    """
    known = (labels.where(F.col("toxic").isin(0, 1)).where(~held_out())
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct())
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              for kind in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1])
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")  # at most twice the sample
            .select("doc_id", "text", "toxic").limit(4 * sample).collect())
    rows.sort(key=lambda row: (row["doc_id"], row["toxic"], row["text"]))
    taken = {kind: max(1, min(sample, n)) for kind, n in counts.items()}
    over = (counts.get(1, 1) / taken.get(1, 1)) / (counts.get(0, 1) / taken.get(0, 1))
    return fit([row["text"] for row in rows], [row["toxic"] for row in rows], toxic_weight=over)


def score_documents(docs: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """doc_id and score of every row, over all windows of its whole text.

    Null and empty texts are scored as one window without words. Rows that
    repeat are scored each; other columns are left out.
    """
    weights, network = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score(texts.to_pylist(), weights, network), pa.float64())],
                    ["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double")


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, Network], threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns, in one pass."""
    weights, network = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield part.filter(pa.array(score(texts.to_pylist(), weights, network) < threshold, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
