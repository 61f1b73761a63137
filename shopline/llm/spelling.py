"""Misspelled words and the frequent word that each stands for.

Two words that differ in one character have almost the same letters: of one
group of letters at most one more, of another at most one less. So every word
is a vector of letter counts, and the vectors form a trie, a level for each group.
A search for near words walks down it with a budget of one letter too many
and one too few, and only the words at the leaves it reaches are compared.

The trie is dealt out to tasks by its upper levels. A word is searched for in its
own branch and in those that its budget reaches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.textbytes import spread
from shopline.session import new_work_folder, shared_folder

#: Letters from the most to the least frequent in European languages; one group and trie level each. Other characters share these groups.
LETTERS = "eiantrsoludcmphgbfvyzkqjwx"
MIN_CHARS, MIN_COUNT = 7, 2
#: A word's form is this many times as frequent as it.
RATIO = 10
#: The upper levels that deal out the trie are so many that no branch below them holds more words than this.
BRANCH_WORDS = 20_000
_FEW = 4
_STEPS = 1 << 18
_CELLS = 1 << 21

_GROUP = np.arange(256) % len(LETTERS)
_GROUP[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))


def text_words(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_chars`` Latin letters (to U+00FF) in the texts, A-Z as a-z."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class Words:
    """Code points, lengths and letter vectors of a column of words."""

    def __init__(self, column: pa.Array):
        self.codes = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32)
        self.sizes = pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.vectors = np.empty((len(column), len(LETTERS)), np.uint8)
        levels = len(LETTERS)
        for a in range(0, len(column), 1 << 15):
            size = self.sizes[a : a + (1 << 15)]
            codes = self.codes[self.starts[a] : self.starts[a] + size.sum()]
            cell = np.repeat(np.arange(len(size)), size) * levels + _GROUP[codes & 255]
            counts = np.bincount(cell, minlength=len(size) * levels).reshape(-1, levels)
            self.vectors[a : a + len(size)] = np.minimum(counts, 255)  # two capped counts are no further apart than the true ones

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` differ by exactly one inserted, deleted or replaced character."""
        a, b = np.where(self.sizes[a] <= self.sizes[b], a, b), np.where(self.sizes[a] <= self.sizes[b], b, a)
        out = np.zeros(len(a), bool)
        order = np.argsort(self.sizes[b], kind="stable")
        done = 0
        while done < len(order):
            # in rows of equal width, the shortest pairs first, so that a very long word widens only its own rows
            step = max(1, _CELLS // max(int(self.sizes[b[order[min(done + 1024, len(order) - 1)]]]), 1))
            part = order[done : done + min(step, 1024)]
            done += len(part)
            width = int(self.sizes[b[part]].max(initial=0)) + 1
            x, y = self._rows(a[part], width), self._rows(b[part], width)
            differ = x != y
            same = self.sizes[a[part]] == self.sizes[b[part]]
            # past the first difference, the longer word goes on one character later
            after = np.logical_or.accumulate(differ, axis=1)[:, :-1]
            later = (after & (x[:, :-1] != y[:, 1:])).any(axis=1)
            out[part] = np.where(same, differ.sum(axis=1) == 1, (self.sizes[b[part]] - self.sizes[a[part]] == 1) & ~later)
        return out

    def _rows(self, which: np.ndarray, width: int) -> np.ndarray:
        at = np.arange(width)
        inside = at < self.sizes[which][:, None]
        return np.where(inside, self.codes[np.where(inside, self.starts[which][:, None] + at, 0)], 0)


class VectorTrie:
    """A trie of letter vectors: level by level, which node a letter count leads to from a node of the level above."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        rows = vectors[self.order]
        new, node = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
        new[:1] = True
        self.ways, self.first = [], []
        for level in range(rows.shape[1]):
            way = node * 256 + rows[:, level]
            new[1:] |= rows[1:, level] != rows[:-1, level]
            first = np.flatnonzero(new)
            self.ways.append(way[first])
            self.first.append(np.append(first, len(rows)))
            node = np.cumsum(new) - 1

    def child(self, level: int, node: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes that the counts lead to, and whether there are such."""
        way = node * 256 + count
        at = np.minimum(np.searchsorted(self.ways[level], way), len(self.ways[level]) - 1)
        return at, (self.ways[level][at] == way) & (count >= 0) & (count < 256)

    def search(self, vectors: np.ndarray, branch: np.ndarray):
        """Pairs of a vector's number and that of a trie word within its budget, in batches.

        Each search starts at the node that ``branch``, the counts of the upper levels, leads to.
        It goes depth first: a batch of steps that grew too large is split, and its first part followed to the end.
        """
        which, node, upper = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), branch.shape[1]
        apart = vectors[:, :upper].astype(np.int16) - branch
        more, less = np.maximum(apart, 0).sum(axis=1), np.maximum(-apart, 0).sum(axis=1)
        for level in range(upper):
            node, found = self.child(level, node, branch[which, level].astype(np.int64))
            which, node = which[found], node[found]
        stack = [(upper, which, node, more[which], less[which])]
        while stack:
            level, which, node, more, less = stack.pop()
            if len(which) > _STEPS:
                half = len(which) // 2
                stack += [(level, *(x[half:] for x in (which, node, more, less))), (level, *(x[:half] for x in (which, node, more, less)))]
                continue
            first = self.first[level - 1] if level else np.array([0, len(self.order)])
            size = first[node + 1] - first[node]
            leaf = (size <= _FEW) | (level == len(self.ways))
            if leaf.any():
                word = self.order[spread(first[node[leaf]], size[leaf])]
                yield np.repeat(which[leaf], size[leaf]), word
            which, node, more, less = (x[~leaf] for x in (which, node, more, less))
            if not len(which):
                continue
            count, steps = vectors[which, level].astype(np.int64), []
            for apart in (0, 1, -1):  # letters that the trie word has more than the one searched for
                may = (less == 0) if apart > 0 else (more == 0) if apart < 0 else slice(None)
                to, found = self.child(level, node[may], count[may] + apart)
                steps.append((which[may][found], to[found], more[may][found] + (apart < 0), less[may][found] + (apart > 0)))
            stack.append((level + 1, *(np.concatenate(x) for x in zip(*steps))))


def _branches(vectors: np.ndarray, upper: int) -> tuple[np.ndarray, np.ndarray]:
    """The branches to search for each word, and the words' numbers: the word's own, and of those within its budget the later ones,
    as two words of different branches need to meet only once."""
    own = vectors[:, :upper].astype(np.int16)
    steps = np.eye(upper, dtype=np.int16)
    changes = np.concatenate((steps, -steps, (steps[:, None] - steps[None]).reshape(-1, upper)))
    # the later branch is the one with the larger count in the first level where they differ
    changes = np.array([c for c in changes if c.any() and c[c != 0][0] > 0], np.int16).reshape(-1, upper)
    out, which = [own], [np.arange(len(own))]
    for change in changes:
        to = own + change
        fits = ((to >= 0) & (to < 256)).all(axis=1)
        out.append(to[fits])
        which.append(np.flatnonzero(fits))
    return np.concatenate(out).astype(np.uint8), np.concatenate(which)


def _near_pairs(words: DataFrame, upper: int, parts: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words one character apart, in both directions."""

    def deal(batches):
        for batch in batches:
            branch, which = _branches(Words(batch.column("word")).vectors, upper)
            which = pa.array(which)
            yield pa.record_batch([pa.array([row.tobytes() for row in branch], pa.binary()), batch.column("word").take(which), batch.column("n").take(which)],
                                  names=["branch", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        column, n = table["word"].combine_chunks(), table["n"].combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
        words = Words(column)
        branch = np.frombuffer(b"".join(table["branch"].to_pylist()), np.uint8).reshape(len(column), upper)
        home = np.flatnonzero((branch == words.vectors[:, :upper]).all(axis=1))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(home):
            is_home = np.zeros(len(column), bool)
            is_home[home] = True
            for a, b in VectorTrie(words.vectors[home]).search(words.vectors, branch):
                b = home[b]
                once = ~is_home[a] | (a < b)  # two words of one branch find each other
                a, b = a[once], b[once]
                near = words.one_apart(a, b)
                left.append(a[near])
                right.append(b[near])
        left, right = np.concatenate(left), np.concatenate(right)
        from_, to = pa.array(np.concatenate((left, right))), pa.array(np.concatenate((right, left)))
        return pa.table({"word": column.take(from_), "near": column.take(to), "near_n": n.take(to)})

    dealt = words.mapInArrow(deal, "branch binary, word string, n long").withColumn("part", F.pmod(F.xxhash64("branch"), F.lit(parts)))
    return dealt.groupBy("part").applyInArrow(search, "word string, near string, near_n long")


def _upper_levels(words: DataFrame, branch_words: int) -> int:
    """How many levels of the trie part the words into branches of at most ``branch_words``, if any number does."""

    def vectors(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([row.tobytes() for row in Words(batch.column("word")).vectors], pa.binary())], names=["vector"])

    found = words.select("word").mapInArrow(vectors, "vector binary").groupBy("vector").count().checkpoint()
    for levels in range(2, 13, 2):
        largest = found.groupBy(F.substring("vector", 1, levels)).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0
        if largest <= branch_words:
            break
    return levels


def spelling_variants(occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO,
                      branch_words: int = BRANCH_WORDS) -> DataFrame:
    """Every word with the form it probably misspells.

    Takes one row for each occurrence of a ``word``; nulls say nothing. Returns
    ``word`` and ``n``, its occurrences, for words of at least ``min_chars``
    characters and ``min_count`` occurrences; ``n_near``, how many of them are one
    inserted, deleted or replaced character away; ``form``, the most frequent of
    those (the smallest of equally frequent ones) if it is at least ``ratio``
    times as frequent, with its count ``form_n``; and ``root``, the last form that
    the word's form leads to, or the word itself.
    """
    spark = occurrences.sparkSession
    shared_folder(spark)
    folder = new_work_folder(spark, "words")
    counted = occurrences.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted.write.parquet(folder)
    words = spark.read.parquet(folder)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.count() // branch_words)
    pairs = _near_pairs(words, _upper_levels(words, branch_words), parts)
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n")).checkpoint()
    return found.join(_roots(found.where("form is not null").select("word", "form")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where the words' forms lead in the end. Every step at least doubles the count of a word, so there are few; each round takes twice as many."""
    roots, moved = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = bool(roots.where("moved").limit(1).count())
    return roots.select("word", "root")
