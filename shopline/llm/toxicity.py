"""Toxicity scores by a small recurrent network, trained and run in numpy.

Each word is the sum of learned vectors: one for the word and one for each of
its character n-grams, which carry over to word forms never seen in training. A
bidirectional gated recurrent network reads overlapping windows of words, and an
attention layer pools its states into the window's score. A text scores as its
most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopline.llm.textbytes import PUNCTUATION, U64, Spans, groups, mix, slices, spread, text_bytes, words

WINDOW, STRIDE = 32, 24
HIDDEN, INPUTS = 8, 16
#: Rows of the table of vectors, picked by hash.
VECTORS = 1 << 15
CHAR_GRAMS = (4,)
#: Training takes at most this many texts of each label, in the order of a hash, and of each at most so many characters in a row.
TRAIN_TEXTS, TRAIN_CHARS = 1200, 12000
EPOCHS = 4


def _words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words, the number of its like and the text offsets; of each different word, its features and their offsets."""
    starts, ends, _, cuts = words(data, offsets, PUNCTUATION)
    spans = Spans(data, lower=True)
    keys = spans.hash(starts, ends)
    order = np.argsort(keys)
    first = groups(keys[order])
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    one = order[first]
    a, b = starts[one], ends[one]
    parts, owner = [keys[one]], [np.arange(len(one))]
    for size in CHAR_GRAMS:
        n = np.maximum(b - a - size + 1, 0)
        at, own = spread(a, n), np.repeat(np.arange(len(one)), n)
        parts.append(mix(spans.hash(at, at + size) + U64(size) + (at == a[own]).astype(U64)))  # a word's start is told from its middle
        owner.append(own)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    features = (np.concatenate(parts)[order] >> U64(49)).astype(np.int64)
    return which, cuts, features, np.searchsorted(owner[order], np.arange(len(one) + 1))


def _windows(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window."""
    n = np.diff(cuts)
    counts = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(n)), counts)
    first = cuts[:-1][text] + STRIDE * spread(np.zeros(len(n), np.int64), counts)
    return first, np.minimum(cuts[1:][text] - first, WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class Network:
    """Weights by name. ``logits`` scores windows; ``forward`` does so for training and keeps what ``backward`` needs."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 11) -> Network:
        r = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls({"vectors": draw(VECTORS, INPUTS) * 30, "w": draw(2, INPUTS, 3 * HIDDEN), "u": draw(2, HIDDEN, 3 * HIDDEN),
                    "b": np.zeros((2, 1, 3 * HIDDEN), np.float32), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)})

    def inputs(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """One vector for each word: the mean of its features'."""
        if len(cuts) < 2:
            return np.zeros((0, INPUTS), np.float32)
        size, vectors = np.diff(cuts), self.weights["vectors"]
        order = np.argsort(-size, kind="stable")
        left, at = np.searchsorted(-size[order], -np.arange(size.max()), "left"), cuts[:-1][order]
        out = np.zeros((len(size), INPUTS), np.float32)
        for k, n in enumerate(left):  # the k-th feature of the n words that have one
            out[:n] += vectors.take(features[at[:n] + k], axis=0)
        out /= size[order][:, None]
        back = np.empty(len(size), np.int64)
        back[order] = np.arange(len(size))
        return out.take(back, axis=0)

    def forward(self, gates: np.ndarray, at: np.ndarray, length: np.ndarray, keep: list) -> np.ndarray:
        """The logit of each window. ``gates``: each word's part of the gates, by direction; ``at``: the windows' words."""
        w, n, steps = self.weights, len(at), at.shape[1]
        states = np.empty((steps, n, 2 * HIDDEN), np.float32)
        for d, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            h = np.zeros((n, HIDDEN), np.float32)
            for t in order:
                x = gates[d].take(at[:, t], axis=0)
                hu = h @ w["u"][d]
                zr = _sigmoid(x[:, : 2 * HIDDEN] + hu[:, : 2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                c = np.tanh(x[:, 2 * HIDDEN :] + r * hu[:, 2 * HIDDEN :])
                inside = (t < length)[:, None]
                new = np.where(inside, h + z * (c - h), h)
                keep.append((d, t, h, hu, z, r, c, inside))
                h = new
                states[t, :, d * HIDDEN : (d + 1) * HIDDEN] = h
        weight = states @ w["attend"]
        weight[np.arange(steps)[:, None] >= length] = -np.inf
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        keep.append((states, weight, pooled))
        return pooled @ w["out"] + w["bias"][0]

    def backward(self, kept: list, at: np.ndarray, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights, and of ``gates``, for the loss's slope by each logit."""
        w = self.weights
        states, weight, pooled = kept.pop()
        g = {name: np.zeros_like(x) for name, x in w.items() if name != "vectors"}
        g["out"], g["bias"][0] = slope @ pooled, slope.sum()
        d_pooled = slope[:, None] * w["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        d_steps = np.zeros((2, *states.shape[:2], 3 * HIDDEN), np.float32)
        d_h, last = None, None
        for d, t, h, hu, z, r, c, inside in reversed(kept):
            if d != last:
                d_h, last = np.zeros_like(h), d
            d_new = d_h + d_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
            d_in = np.where(inside, d_new, 0)
            d_c = d_in * z * (1 - c * c)
            d_z = d_in * (c - h) * z * (1 - z)
            d_r = d_c * hu[:, 2 * HIDDEN :] * r * (1 - r)
            d_x = np.concatenate((d_z, d_r, d_c), axis=1)
            d_hu = np.concatenate((d_z, d_r, d_c * r), axis=1)
            g["u"][d] += h.T @ d_hu
            d_h = np.where(inside, d_new * (1 - z), d_new) + d_hu @ w["u"][d].T
            d_steps[d, t] = d_x
        order = np.argsort(at.T.ravel(), kind="stable")
        first = groups(at.T.ravel()[order])
        return g, np.stack([np.add.reduceat(x.reshape(-1, 3 * HIDDEN)[order], first) for x in d_steps])

    def logits(self, gates: list[list[np.ndarray]], at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """As ``forward``, for scoring alone, and from ``split_gates``: a state is only kept as its attention and its part of the logit."""
        w, (n, steps) = self.weights, at.shape
        ends = np.stack((w["attend"], w["out"]), axis=1)
        parts = np.zeros((steps, n, 2), np.float32)
        full, by_step = int(length.min()), np.ascontiguousarray(at.T)
        for d, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            h, end = np.zeros((n, HIDDEN), np.float32), ends[d * HIDDEN : (d + 1) * HIDDEN]
            # each gate by itself, so that numpy works on whole blocks of memory
            (table_z, u_z), (table_r, u_r), (table_c, u_c) = zip(gates[d], np.split(w["u"][d], 3, axis=1))
            for t in order:
                word = by_step[t]
                z, r, c = table_z.take(word, axis=0), table_r.take(word, axis=0), h @ u_c
                z += h @ u_z
                r += h @ u_r
                c *= _sigmoid(r)
                c += table_c.take(word, axis=0)
                np.tanh(c, out=c)
                c -= h
                c *= _sigmoid(z)
                if t >= full:
                    c *= (t < length)[:, None]
                h += c
                parts[t] += h @ end
        weight = parts[:, :, 0]
        weight[np.arange(steps)[:, None] >= length] = -np.inf
        weight = np.exp(weight - weight.max(axis=0))
        return (weight * parts[:, :, 1]).sum(axis=0) / weight.sum(axis=0) + w["bias"][0]

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights["w"] + self.weights["b"]

    def split_gates(self, inputs: np.ndarray) -> list[list[np.ndarray]]:
        return [[np.ascontiguousarray(part) for part in np.split(g, 3, axis=1)] for g in self.gates(inputs)]


def _window_words(which: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    at = first[:, None] + np.minimum(np.arange(WINDOW), length[:, None] - 1)
    return which[at]


def train_network(texts: pa.Array, toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> Network:
    """Learns from labelled texts. Only a few words make a text toxic, so after the first two passes a toxic
    text teaches by its most toxic window alone, and the others say nothing."""
    net = Network.fresh(seed)
    data, offsets = text_bytes(texts)
    which, cuts, features, of_word = _words_of(data, offsets)
    first, length, text = _windows(cuts)
    if not len(first) or toxic.all() or not toxic.any():
        net.weights["out"][:] = 0
        net.weights["bias"][0] = 4.0 if len(toxic) and toxic.all() else -4.0
        return net
    at = _window_words(which, first, length)
    label = toxic[text].astype(np.float32)
    tuning = np.arange(len(toxic)) % 5 == 0  # these texts only set the threshold
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in net.weights.items()}
    random, step = np.random.default_rng(seed), 0
    for epoch in range(epochs):
        use = ~tuning[text]
        if epoch >= 2:
            gates = net.split_gates(net.inputs(features, of_word))
            score = np.concatenate([net.logits(gates, at[i : i + 1024], length[i : i + 1024]) for i in range(0, len(at), 1024)])
            best = np.lexsort((-score, text))
            teaches = label == 0
            teaches[best[groups(text[best])]] = True
            use &= teaches
        chosen = random.permutation(np.flatnonzero(use))
        heavy = max((label[chosen] == 0).sum() / max(label[chosen].sum(), 1), 1.0) ** 0.5  # toxic windows are the fewer
        size = min(max(len(chosen) // 50, 16), 512)  # a small sample still makes some fifty steps
        for part in (chosen[i : i + size] for i in range(0, len(chosen), size)):
            used, local = np.unique(at[part], return_inverse=True)
            local = local.reshape(-1, WINDOW)
            count = of_word[used + 1] - of_word[used]
            own = features[spread(of_word[used], count)]
            own_cuts = np.concatenate(([0], np.cumsum(count)))
            inputs, kept = net.inputs(own, own_cuts), []
            logit = net.forward(net.gates(inputs), local, length[part], kept)
            slope = (_sigmoid(logit) - label[part]) * np.where(label[part] > 0, heavy, 1).astype(np.float32) / len(part)
            g, d_gates = net.backward(kept, local, slope)
            g["w"] = inputs.T @ d_gates
            g["b"] = d_gates.sum(axis=1, keepdims=True)
            d_inputs = np.einsum("dwg,dig->wi", d_gates, net.weights["w"]) / count[:, None].astype(np.float32)
            order = np.argsort(own)
            rows = own[order][groups(own[order])]
            g_rows = np.add.reduceat(np.repeat(d_inputs, count, axis=0)[order], groups(own[order]))
            step += 1
            for name, x in net.weights.items():
                pick = rows if name == "vectors" else slice(None)
                slope_, (mean, square) = (g_rows if name == "vectors" else g[name]), moments[name]
                mean[pick] = 0.9 * mean[pick] + 0.1 * slope_
                square[pick] = 0.99 * square[pick] + 0.01 * slope_ * slope_
                x[pick] -= (0.02 if name != "vectors" else 0.1) * mean[pick] / (np.sqrt(square[pick]) + 1e-6)
    # a text has many windows to go wrong in, so the threshold is set on whole texts that taught nothing
    logit = _text_logits(net, len(toxic), which, cuts, net.split_gates(net.inputs(features, of_word)))
    low, high = np.sort(logit[tuning & toxic]), np.sort(logit[tuning & ~toxic])
    if len(low) and len(high):
        tried = np.unique(np.concatenate((low, high)))
        tried = (tried[1:] + tried[:-1]) / 2
        wrong = np.searchsorted(low, tried) / len(low) + 3 * (1 - np.searchsorted(high, tried) / len(high))
        if len(tried):
            net.weights["bias"][0] -= np.median(tried[wrong == wrong.min()])
    return net


def _text_logits(net: Network, texts: int, which: np.ndarray, cuts: np.ndarray, gates: list[list[np.ndarray]]) -> np.ndarray:
    """The highest logit among each text's windows; minus infinity for a text without words."""
    first, length, text = _windows(cuts)
    out = np.full(texts, -np.inf)
    order = np.argsort(-length, kind="stable")  # whole windows first, which need no masks
    for i in range(0, len(order), 4096):
        part = order[i : i + 4096]
        np.maximum.at(out, text[part], net.logits(gates, _window_words(which, first[part], length[part]), length[part]))
    return out


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Network:
    """A network for the labelled documents: a bounded sample of them, of 1,200 toxic and 1,200 other texts of any length,
    is collected and learned on the driver. A text of over 12,000 characters teaches by a stretch of so many, drawn by a
    hash. Rows without id, label or text teach nothing."""
    wanted = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    draw = F.xxhash64("doc_id")
    start = F.pmod(draw, F.greatest(F.length("text") - TRAIN_CHARS, F.lit(0)) + 1) + 1
    texts = documents.where("text is not null").select("doc_id", F.substr("text", start.cast("int"), F.lit(TRAIN_CHARS)).alias("text"), draw.alias("draw"))
    # the sample is drawn by ids, so that only its texts leave their place
    known = texts.select("doc_id", "draw").distinct().join(wanted, "doc_id")
    drawn = [known.where(which).orderBy("draw", "doc_id").limit(TRAIN_TEXTS) for which in ("toxic = 1", "toxic = 0")]
    both = texts.join(F.broadcast(drawn[0].unionByName(drawn[1]).drop("draw")), "doc_id")
    picked = [both.where(which).orderBy("draw", "text").limit(TRAIN_TEXTS).select("text", "toxic") for which in ("toxic = 1", "toxic = 0")]
    rows = picked[0].unionByName(picked[1]).toArrow()
    return train_network(rows["text"], rows["toxic"].to_numpy() == 1)


def score_toxicity(documents: DataFrame, network: Network) -> DataFrame:
    """The documents with ``toxicity``, from 0 to 1, in place of a column of that name.

    All overlapping windows of a text are scored, to its end. A text without words, or a null one, scores 0.
    """
    weights = documents.sparkSession.sparkContext.broadcast(network.weights)
    documents = documents.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(weights.value)
        for batch in slices(batches, "text"):
            which, cuts, features, of_word = _words_of(*text_bytes(batch.column("text")))
            logit = _text_logits(net, batch.num_rows, which, cuts, net.split_gates(net.inputs(features, of_word)))
            out = np.where(np.isfinite(logit), _sigmoid(np.maximum(logit, -700)), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, "toxicity"])

    return documents.mapInArrow(score, T.StructType([*documents.schema.fields, T.StructField("toxicity", T.DoubleType())]))
