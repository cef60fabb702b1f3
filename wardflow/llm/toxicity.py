"""Toxicity of documents by a small recurrent network, trained and run with numpy.

Words enter as evidence on two levels: how much more often toxic than other
labelled texts hold the word, and its character n-grams.  A bidirectional gated
recurrent network reads windows of words, attention pools its states, and a
document scores as high as the worst of all its overlapping windows.

Labels are given for whole texts.  Training therefore starts from the windows
with most evidence and later takes those that the network itself finds worst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm import words

WINDOW, STEP = 32, 16
BUCKETS = 1 << 18
STATES = 8
INPUTS = 4  # evidence of the word, most and mean of its n-grams, and a mark of a real word
KEPT = 200_000
DOUBT = 3.0


def word_features(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words and of their n-grams of 4 to 7 bytes, ends marked; word ``i`` has those from ``bounds[i]``."""
    marked = "^" + "$^".join(b" ".join(found).decode("utf-8", "replace").lower().split(" ")) + "$"
    data = np.frombuffer(marked.encode(), np.uint8)
    starts, ends = np.flatnonzero(data == ord("^")), np.flatnonzero(data == ord("$")) + 1
    up, down = words.powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[:-1], out=sums[1:])
    bucket = lambda a, b: (words.mix((sums[b] - sums[a]) * down[a]) & np.uint64(BUCKETS - 1)).astype(np.int64)
    whole, of, grams = bucket(starts, ends), [np.arange(len(starts))], [bucket(starts, ends)]
    owner = np.repeat(np.arange(len(starts)), ends - starts)
    for n in range(4, 8):
        at = np.flatnonzero(np.arange(len(data)) + n <= ends[owner])
        of.append(owner[at])
        grams.append(bucket(at, at + n))
    order = np.argsort(np.concatenate(of), kind="stable")
    return whole, np.concatenate(grams)[order], np.searchsorted(np.concatenate(of)[order], np.arange(len(starts)))


def _evidence(toxic: np.ndarray, other: np.ndarray, share: float) -> np.ndarray:
    """Log odds of toxic texts among those that hold a feature, over the odds among all."""
    odds = (toxic + DOUBT * share) / (other + DOUBT * (1 - share))
    return np.log(odds * (1 - share) / share).astype(np.float32)


def _inputs(word: np.ndarray, gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Input rows of words from their evidence; word ``i`` has the n-grams from ``bounds[i]``."""
    size = np.diff(np.append(bounds, len(gram)))
    return np.stack([word, np.maximum.reduceat(gram, bounds), np.add.reduceat(gram, bounds) / size, np.ones(len(word))], 1).astype(np.float32)


def windows(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, padded with zeros, and the text of each; a text without words has none."""
    n = np.diff(bounds)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(n)), count)
    start = bounds[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    at = start[:, None] + np.arange(WINDOW)
    inside = at < bounds[text + 1][:, None]
    return np.where(inside[..., None], rows[np.minimum(at, max(len(rows) - 1, 0))], 0) if len(rows) else np.zeros((0, WINDOW, INPUTS), np.float32), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers of opposite direction, attention, and one output."""

    def __init__(self, rng: np.random.Generator):
        self.p = {"attend": np.zeros(2 * STATES), "out": rng.normal(0, 0.3, 2 * STATES), "bias": np.zeros(1)}
        for side in "lr":
            self.p |= {f"{side}x": rng.normal(0, 0.3, (INPUTS, 3 * STATES)), f"{side}h": rng.normal(0, 0.3, (STATES, 3 * STATES)), f"{side}b": np.zeros(3 * STATES)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, side: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word, for ``x`` of words by windows by inputs."""
        weights, k = self.p[f"{side}h"], STATES
        given = x @ self.p[f"{side}x"] + self.p[f"{side}b"]
        h, out = np.zeros((x.shape[1], k), np.float32), np.empty((*x.shape[:2], k), np.float32)
        for t in range(len(x)) if side == "l" else range(len(x) - 1, -1, -1):
            own = h @ weights
            gates = _sigmoid(given[t, :, : 2 * k] + own[:, : 2 * k])
            z, r = gates[:, :k], gates[:, k:]
            new = np.tanh(given[t, :, 2 * k :] + r * own[:, 2 * k :])
            if keep is not None:
                keep.append((t, h, z, r, new, own[:, 2 * k :]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def forward(self, batch: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows."""
        x = np.ascontiguousarray(batch.transpose(1, 0, 2))
        steps = {s: [] if keep is not None else None for s in "lr"}
        h = np.concatenate([self._read(s, x, steps[s]) for s in "lr"], axis=2)
        weight = np.exp(np.clip(h @ self.p["attend"], -30, 30)) * x[..., -1]
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbk->bk", weight, h)
        if keep is not None:
            keep.update(x=x, steps=steps, h=h, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, batch: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        c: dict = {}
        error = ((_sigmoid(self.forward(batch, c)) - label) / len(label)).astype(np.float32)
        g = {"out": c["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * self.p["out"]
        gain = np.einsum("tbk,bk->tb", c["h"], pooled)
        attend = c["weight"] * (gain - (c["weight"] * gain).sum(axis=0))
        g["attend"] = np.einsum("tb,tbk->k", attend, c["h"])
        states = c["weight"][..., None] * pooled + attend[..., None] * self.p["attend"]
        for i, side in enumerate("lr"):
            weights, from_out = self.p[f"{side}h"], states[..., i * STATES : (i + 1) * STATES]
            given, back = np.zeros((*c["x"].shape[:2], 3 * STATES), np.float32), 0
            g[f"{side}h"] = np.zeros_like(weights)
            for t, h, z, r, new, own in reversed(c["steps"][side]):
                d = from_out[t] + back
                d_new = d * (1 - z) * (1 - new * new)
                d_z, d_r = d * (h - new) * z * (1 - z), d_new * own * r * (1 - r)
                given[t] = np.concatenate([d_z, d_r, d_new], axis=1)
                inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g[f"{side}h"] += h.T @ inner
                back = d * z + inner @ weights.T
            g[f"{side}x"] = np.einsum("tbi,tbk->ik", c["x"], given)
            g[f"{side}b"] = given.sum(axis=(0, 1))
        return g

    def train(self, batch: np.ndarray, label: np.ndarray, rng: np.random.Generator, epochs: int, rate: float = 0.01) -> None:
        """Adam steps over shuffled parts of the windows."""
        mean, square, step = {k: 0 for k in self.p}, {k: 0 for k in self.p}, 0
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(label)), -(-len(label) // 128)):
                step += 1
                for k, g in self.gradients(batch[part], label[part]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * move).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: np.ndarray  # of words and of n-grams, by bucket
    network: Network
    known: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def _rows(self, w: words.Words) -> np.ndarray:
        """Input rows of all words of a slice; those of earlier slices are kept."""
        unique, first, of = np.unique(w.hashes, return_index=True, return_inverse=True)
        keys = unique.tolist()
        if len(self.known) > KEPT:
            self.known.clear()
        rows = self.known
        new = [(k, i) for k, i in zip(keys, first.tolist(), strict=True) if k not in rows]
        if new:
            whole, grams, bounds = word_features([w.word(i) for _, i in new])
            fresh = _inputs(self.evidence[0][whole], self.evidence[1][grams], bounds)
            rows.update(zip((k for k, _ in new), fresh, strict=True))
        return np.array([rows[k] for k in keys], np.float32)[of]

    def score(self, texts: pa.Array) -> list[float]:
        """The highest probability among each text's windows; 0 for a text without words."""
        out = []
        for w in words.read_words(texts, words.LETTERS_AND_DIGITS):
            best = np.zeros(len(w.bounds) - 1)
            if len(w.hashes):
                batch, text = windows(self._rows(w), w.bounds)
                for i in range(0, len(text), 4096):
                    np.maximum.at(best, text[i : i + 4096], _sigmoid(self.network.forward(batch[i : i + 4096])))
            out += best.tolist()
        return out


def fit_toxicity(texts: list[str], toxic: list[int], seed: int = 5) -> ToxicityModel:
    """A model from labelled texts that fit in memory."""
    rng, label = np.random.default_rng(seed), np.array(toxic, float)
    share = min(max(label.mean(), 0.01), 0.99)
    place: dict[bytes, int] = {}
    held = []
    for w in words.read_words(pa.array(texts, pa.string()), words.LETTERS_AND_DIGITS):
        own = np.array([place.setdefault(w.word(i), len(place)) for i in range(len(w.hashes))], np.int64)
        held += [own[a:b] for a, b in zip(w.bounds, w.bounds[1:], strict=False)]
    whole, grams, bounds = word_features(list(place)) if place else (np.zeros(0, np.int64),) * 3
    features = np.split(grams, bounds[1:])
    counts = np.zeros((2, 2, BUCKETS))  # words or n-grams, other or toxic texts
    for row, y in zip(held, toxic, strict=True):
        if len(row):
            own = np.unique(row)
            counts[0, y, np.unique(whole[own])] += 1
            counts[1, y, np.unique(np.concatenate([features[i] for i in own]))] += 1

    def inputs(row: np.ndarray, y: int) -> np.ndarray:
        """Evidence without the text's own label, so that rare words tell nothing about it."""
        unique, of = np.unique(row, return_inverse=True)
        own = [features[i] for i in unique]
        at = whole[unique], np.concatenate(own)
        word, gram = (_evidence(counts[k, 1, at[k]] - y, counts[k, 0, at[k]] - (1 - y), share) for k in (0, 1))
        return _inputs(word, gram, np.cumsum([0] + [len(f) for f in own[:-1]]))[of]

    cut = [windows(inputs(row, y), np.array([0, len(row)]))[0] for row, y in zip(held, toxic, strict=True) if len(row)]
    label = np.array([y for row, y in zip(held, toxic, strict=True) if len(row)], np.float32)
    evidence = np.stack([_evidence(c[1], c[0], share) for c in counts])
    model = ToxicityModel(evidence, Network(rng))
    if not len(cut):
        return model
    every, owner = np.concatenate(cut), np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    worst = np.maximum(every[..., :2], 0).sum(axis=(1, 2))
    for epochs in (6, 4, 4):
        order = np.lexsort((-worst, owner))
        top = order[np.searchsorted(owner[order], np.arange(len(cut)))]
        calm = rng.choice(np.flatnonzero(label[owner] == 0), len(cut) // 2) if (label == 0).any() else top[:0]
        chosen = np.concatenate([top, calm])
        model.network.train(every[chosen], label[owner[chosen]], rng, epochs)
        worst = np.concatenate([model.network.forward(every[i : i + 4096]) for i in range(0, len(every), 4096)])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, texts: int = 3000) -> ToxicityModel | None:
    """A model from the ``text`` of ``docs`` and the ``toxic`` (0 or 1) of ``labels`` with the same ``doc_id``.

    It is fitted to about ``texts`` texts, a third of them toxic if there are
    enough, drawn by a hash of the id.  Rows with a NULL are left out; unless both
    labels occur there is no model.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    part = {1: min(sizes[1], texts // 3)}
    part[0] = min(sizes[0], texts - part[1])
    share = F.when(F.col("toxic") == 1, part[1] / sizes[1]).otherwise(part[0] / sizes[0])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= share * (1 << 30))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")  # about ``texts`` rows
    rows = sorted((r["doc_id"], r["text"], r["toxic"]) for r in rows.collect())
    return fit_toxicity([text for _, text, _ in rows], [toxic for _, _, toxic in rows]) if len({x[2] for x in rows}) > 1 else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, column: str = "toxicity") -> DataFrame:
    """Adds the score of every whole ``text`` as ``column`` (replaced if there), from 0 to 1.

    A NULL text, or one without words, scores 0, and so does every text without a model.
    """
    kept = docs.drop(column)
    if model is None:
        return kept.withColumn(column, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType(kept.schema.fields + [T.StructField(column, T.DoubleType())])

    def score(batches):
        for batch in batches:
            scores = pa.array(shared.value.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return kept.mapInArrow(score, kind)
