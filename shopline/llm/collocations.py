"""Phrases whose words stand together more often than their frequencies explain.

A phrase can be frequent only if all its parts are. The corpus first agrees on
which phrases may be: every shard of documents sends short hashes of its words and
phrases to buckets of the hash range, which add up the counts. Sharing a hash can only make a
phrase look more frequent, so none is lost. Each shard then builds a trie of the phrases that may
be frequent, sends all positions of its texts through it, a word at a time, and
counts the states they reach; the shards' counts add up to exact ones.

Candidates grow with the corpus, so no task gets them all: a shard's trie holds those that its own texts have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopline.llm.corpus_counts import answers, ask_counts, bucket_count, in_shards
from shopline.llm.phrase_trie import DEAD, ROOT, PhraseTrie
from shopline.llm.textbytes import U64, Spans, mix, spread, text_bytes, words
from shopline.session import new_work_folder

MAX_WORDS, MIN_COUNT, TOP = 3, 10, 2000
#: A phrase goes if a longer one has at least so many percent of its occurrences.
WITHIN_PERCENT = 50
#: Bytes of a hash that are sent; five tell apart a million million phrases.
_KEY_BYTES = 5

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of a shard's texts, with hashes of the phrases of one to ``max_words`` words that start at each."""

    def __init__(self, table: pa.Table, max_words: int):
        self.data, offsets = text_bytes(table["text"])
        self.starts, self.stops, text, _ = words(self.data, offsets, _ENDS_WORD)
        langs = pc.dictionary_encode(table["lang"].combine_chunks())
        langs = langs.combine_chunks() if isinstance(langs, pa.ChunkedArray) else langs
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[text]
        names, cuts = text_bytes(self.langs)
        of_lang = Spans(names).hash(cuts[:-1], cuts[1:])
        # the factor tells "und" in language "de" from "de" in language "und"
        word = mix(Spans(self.data, lower=True).hash(self.starts, self.stops) * U64(0x9E3779B97F4A7C15) + (of_lang[self.lang] if len(text) else U64(0)))
        breaks = np.concatenate(([0], np.cumsum(_ENDS_PIECE[self.data])))
        joined = (breaks[self.starts[1:]] == breaks[self.stops[:-1]]) & (text[1:] == text[:-1])
        self.word, phrase, at = word, word, np.arange(len(word))
        self.hashes, self.at = [word], [at]
        for size in range(2, max_words + 1):
            at = at[at + size - 1 < len(word)]
            phrase = phrase[: len(at)]
            on = joined[at + size - 2]
            at, phrase = at[on], mix(phrase[on] * U64(0x9E3779B97F4A7C15) + word[at[on] + size - 1])
            self.hashes.append(phrase)
            self.at.append(at)
            full = np.zeros(len(word), U64)  # by position again, for the next size
            full[at] = phrase
            phrase, at = full[at], at

    def strings(self, one: np.ndarray) -> pa.Array:
        """The words at some positions, as strings."""
        size = self.stops[one] - self.starts[one]
        text = _LOWER[self.data[spread(self.starts[one], size)]]
        return pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(np.concatenate(([0], np.cumsum(size))).astype(np.int64)), pa.py_buffer(text))


def _count_phrases(found: _Words, bounds: np.ndarray, keys_at: np.ndarray, min_count: int) -> pa.Table:
    """The shard's exact counts of all phrases whose bound is high enough, by their texts."""
    out = [pa.table({"lang": found.langs, "words": pa.array([0] * len(found.langs), pa.int32()), "phrase": pa.array([""] * len(found.langs)),
                     "n": pa.array(np.bincount(found.lang, minlength=len(found.langs)))})]
    _, one, code = np.unique(found.word, return_index=True, return_inverse=True)
    strings = found.strings(one)
    trie = PhraseTrie(len(one))
    keys_at = keys_at[bounds >= min_count]
    state, before = np.full(len(code), ROOT), 0
    for size, at in enumerate(found.at, 1):
        own = keys_at[(keys_at >= before) & (keys_at < before + len(at))] - before
        before += len(at)
        candidates = at[own]
        # what the phrase starts with, and what it ends with, must be phrases of the trie too
        parts = (state[candidates] != DEAD) & ((size == 1) | (state[np.minimum(candidates + 1, len(state) - 1)] != DEAD))
        candidates = candidates[parts]
        trie.add(state[candidates], code[candidates + size - 1])
        reached = np.full(len(code), DEAD)
        reached[at] = trie.step(state[at], code[at + size - 1])
        state = reached
        counts = np.bincount(state)
        counts[DEAD : DEAD + 1] = 0
        accepted = np.flatnonzero(counts)
        somewhere = np.zeros(len(counts), np.int64)
        somewhere[state] = np.arange(len(state))
        first = somewhere[accepted]
        phrase = [strings.take(pa.array(code[first + k])) for k in range(size)]
        out.append(pa.table({"lang": found.langs.take(pa.array(found.lang[first])), "words": pa.array(np.full(len(first), size, np.int32)),
                             "phrase": pc.binary_join_element_wise(*phrase, pa.scalar(" ", pa.large_string())).cast(pa.string()), "n": pa.array(counts[accepted])}))
    return pa.concat_tables(out)


def frequent_phrases(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, **shard_bytes: int) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` for all words and phrases with at least ``min_count`` occurrences, and for each
    language the number of all its words, as the phrase of 0 words."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    shards, _ = in_shards(texts, **shard_bytes)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, n = np.unique(np.concatenate(_Words(table, max_words).hashes), return_counts=True)
        return keys, np.minimum(n, min_count)  # enough to tell whether the sum reaches it

    replies = ask_counts(shards, keys_of, bucket_count(documents.sparkSession), _KEY_BYTES).select("shard", "bucket", "counts")

    def count(table: pa.Table, replies: pa.Table) -> pa.Table:
        found = _Words(table, max_words)
        _, keys_at = np.unique(np.concatenate(found.hashes), return_index=True)
        return _count_phrases(found, answers(replies), keys_at, min_count)

    counts = shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(count, "lang string, words int, phrase string, n long")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def collocations(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP, **shard_bytes: int) -> DataFrame:
    """Each language's ``top`` phrases by how much their words stick together.

    Takes ``doc_id``, ``text`` and ``lang`` (null: ``und``). Words are runs of bytes other than spaces, tabs and
    the marks and line breaks that end a piece of text, with A-Z as a-z; phrases don't leave their piece.

    A phrase of ``a`` occurrences scores 1,000,000 a² / (l r), rounded down, where ``l`` and ``r`` are
    the occurrences of the two parts it is cut into; of all cuts the one of the lowest score counts, of equal ones the
    first. Phrases that occur at least half the time within a longer frequent one don't count. Returns
    ``lang``, ``rank`` (by score, then occurrences, then text), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "phrases")
    frequent_phrases(documents, max_words, min_count, **shard_bytes).write.parquet(folder)
    found = spark.read.parquet(folder)
    phrases = found.where("words > 1").withColumnRenamed("n", "a")
    parts = found.where("words > 0")

    first = F.expr("substring_index(phrase, ' ', cut)")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn("first", first)
    cuts = cuts.withColumn("rest", F.substr("phrase", F.length("first") + 2))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumn("numerator", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("denominator", l * r)
    score = F.expr("numerator div denominator").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("best"))

    word = F.split("phrase", " ")
    inner = F.array(*(F.when(F.col("words") >= at + size, F.array_join(F.slice(word, at + 1, size), " "))
                      for size in range(2, max_words) for at in range(max_words - size + 1)), F.lit(None).cast("string"))
    longer = phrases.select("lang", F.explode(F.when(F.col("words") > 2, inner)).alias("phrase"), "words", F.col("a").alias("longer"))
    longer = longer.where((F.size(F.split("phrase", " ")) < F.col("words"))).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    stay = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < WITHIN_PERCENT * F.col("a")))

    ranks = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = stay.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
