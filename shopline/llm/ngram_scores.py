"""Log-probabilities of texts under a word model of the corpus.

The model is a weighted backoff automaton. Its states are contexts that training texts have: the last two words, the
last word, or nothing. An arc leads from a state over each word that follows it in training, and weighs that word's smoothed
probability there. Every state but the empty one has a failure arc to the state of one word less, which a text takes where its
next word has no arc; the weights of a state's arcs and of what lies behind its failure arc add up to one.
A text is one path from left to right that starts and ends at a text boundary. It always carries the longest context
known, and its score adds up the logarithms of all arcs taken.

No automaton of the whole corpus is ever in one place: every shard of documents asks for the counts behind the
states and arcs that its own texts can reach. Word triples are asked for once the counts of word pairs tell which states exist.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.corpus_counts import answers, ask_counts, bucket_count, in_shards
from shopline.llm.textbytes import U64, WHITE_SPACE, Spans, groups, mix, text_bytes, words

#: A state of one word, and one of two, gives its failure arc the weight of so many words seen after it.
FAILURE_WEIGHTS = (64.0, 16.0)
#: Two words are a state if training texts have them together at least so often.
PAIR_STATE = 2
#: Large shards ask less often for what they share; their arrays take about 100 bytes for each word.
SHARD_BYTES = 8 << 20
#: Features are told apart by 56 bits.
_KEY_BYTES = 7
_STEP = U64(0x9E3779B97F4A7C15)
_END = mix(np.array([3], dtype=U64))[0] >> U64(3)
_PAIRS = U64(1 << 61)  # words hash below this, word pairs above, so that their buckets differ


def _before(values: np.ndarray, cuts: np.ndarray, first) -> np.ndarray:
    """Each token's value of the token before it, and ``first`` where a text starts."""
    out = np.roll(values, 1)
    out[cuts[:-1]] = first
    return out


class _Tokens:
    """The words of a shard's texts, each text closed by an end token, with the pairs and triples that they end."""

    def __init__(self, table: pa.Table):
        data, offsets = text_bytes(table["text"])
        starts, stops, _, cuts = words(data, offsets, WHITE_SPACE)
        texts = len(offsets) - 1
        self.cuts = cuts + np.arange(texts + 1)
        self.word = np.full(len(starts) + texts, _END, dtype=U64)
        inner = np.ones(len(self.word), dtype=bool)
        inner[self.cuts[1:] - 1] = False
        self.word[inner] = Spans(data, lower=True).hash(starts, stops) >> U64(3)
        pair = mix(_before(self.word, self.cuts, _END) * _STEP + self.word)  # a text starts where the last one ended
        self.pair = np.where(pair < _PAIRS, pair | _PAIRS, pair)
        train = table["train"].combine_chunks().fill_null(False).to_numpy(zero_copy_only=False)
        self.train = np.repeat(train, np.diff(self.cuts))

    def triples(self) -> np.ndarray:
        return mix(_before(self.pair, self.cuts, U64(0)) * _STEP + self.word)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The different words and pairs, sorted, and how often the shard's training texts have them."""
        parts = [_counts(keys, self.train) for keys in (self.word, self.pair)]
        return np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts])

    def known(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """How often all training texts have each token's word, and its pair."""
        found = answers(replies).astype(np.float64)
        word = _places(self.word)
        return found[word], found[word.max(initial=-1) + 1 :][_places(self.pair)]


def _places(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the different keys in their order."""
    order = np.argsort(keys)
    first = groups(keys[order])
    places = np.empty(len(keys), dtype=np.int64)
    places[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    return places


def _counts(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and how many training tokens have each."""
    order = np.argsort(keys)
    first = groups(keys[order])
    return keys[order][first], np.add.reduceat(train[order].astype(np.int64), first) if len(first) else first


def _path(levels: list[tuple[np.ndarray, np.ndarray, float]], alone: np.ndarray) -> np.ndarray:
    """The log10 weight of the arcs that each token takes.

    ``levels`` are the states of one word, of two, and so on: how often training texts have each token's
    context and the token after it (the context is no state where that is 0), and the failure arc's weight. The empty state
    has an arc of weight ``alone`` for every token. A context depends on nothing but the words before it, so all tokens move at once.
    """
    arcs = [alone]
    for context, seen, weight in levels:
        arcs.append((seen + weight * arcs[-1]) / (context + weight))
        arcs[-1] = np.where(context > 0, arcs[-1], arcs[-2])
    taken, waits = np.zeros(len(alone)), np.ones(len(alone), dtype=bool)
    for (context, seen, weight), arc in zip(levels[::-1], arcs[:0:-1]):
        found = waits & (seen > 0) & (context > 0)
        taken[found] += np.log10(arc[found])
        waits &= ~found
        fails = waits & (context > 0)
        taken[fails] += np.log10(weight / (context[fails] + weight))
    taken[waits] += np.log10(alone[waits])
    return taken


def score_texts(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``train`` is true.

    Takes ``doc_id``, ``text`` and ``train``, and returns for every row ``doc_id``,
    ``train``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens`` (all tokens of training texts), ``base_score`` (words counted alone, with one added to each count) and
    ``score`` (the automaton's).

    Tokens are the texts' runs of bytes other than ASCII white space, with A-Z
    lower-cased, and one end token for each text. A null or empty text is its end token. A null ``train`` is
    false. Without any training text, every token is unknown and has a probability of 1.
    """
    shards, _ = in_shards(documents.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train")), shard_bytes)
    buckets = 8 * math.ceil(bucket_count(documents.sparkSession) / 8)
    counts = ask_counts(shards, lambda table: _Tokens(table).counts(), buckets, _KEY_BYTES)
    # words hash to the first eighth of the buckets, word pairs to the rest
    totals = counts.where(F.col("bucket") < buckets // 8).agg(
        *(F.sum(name).alias(name) for name in ("total", "keys_seen", "keys_once", "keys_twice")))
    short = counts.select("shard", "bucket", "counts").repartition("shard")

    def ask_triples(table: pa.Table, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = _Tokens(table)
        asked = _before(tokens.known(replies)[1], tokens.cuts, 0) >= PAIR_STATE
        return _counts(tokens.triples()[asked], tokens.train[asked])

    # the answers for triples have the bucket numbers after those for words and pairs
    triples = ask_counts(shards, ask_triples, buckets, _KEY_BYTES, known=short)
    long = triples.select("shard", (F.col("bucket") + buckets).alias("bucket"), "counts").repartition("shard")
    replies = short.union(long).crossJoin(F.broadcast(totals))

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        first = replies.slice(0, 1).to_pylist()[0]
        n, kinds, once, twice = (first[name] or 0 for name in ("total", "keys_seen", "keys_once", "keys_twice"))
        of_triples = pc.greater_equal(replies["bucket"], buckets)
        word, pair = tokens.known(replies.filter(pc.invert(of_triples)))
        two_words = _before(pair, tokens.cuts, 0)
        two_words[two_words < PAIR_STATE] = 0
        triple, asked = np.zeros(len(word)), two_words > 0
        triple[asked] = answers(replies.filter(of_triples))[_places(tokens.triples()[asked])]
        cut = min(max(once / max(once + 2 * twice, 1), 0.01), 0.99)  # taken off each count for the unknown words
        alone = np.where(word > 0, word - cut, cut * kinds) / n if n else np.ones(len(word))
        ends = word[tokens.cuts[1:] - 1]
        levels = [(_before(word, tokens.cuts, ends), pair, FAILURE_WEIGHTS[0]),
                  (two_words, triple, FAILURE_WEIGHTS[1])]
        add = lambda x: np.add.reduceat(x, tokens.cuts[:-1])
        return pa.table({
            "doc_id": table["doc_id"], "train": table["train"],
            "n_tokens": pa.array(np.diff(tokens.cuts), pa.int64()),
            "n_known": pa.array(add((word > 0).astype(np.int64)), pa.int64()),
            "train_tokens": pa.array(np.full(table.num_rows, n), pa.int64()),
            "base_score": pa.array(add(np.log10((word + 1) / (n + kinds + 1)))),
            "score": pa.array(add(_path(levels, alone))),
        })

    return shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(
        score, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
