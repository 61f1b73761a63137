"""Collocations against a brute-force version. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopline.llm.collocations import collocations
from shopline.llm.phrase_trie import DEAD, ROOT, PhraseTrie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, max_words, min_count, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in known.items():
            within = [b for q, b in known.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= 50 * a for b in within):
                continue
            score, _, l, r = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(seed):
    draw = random.Random(seed)
    vocabulary = ["New", "york", "ÉTÉ", "los", "angeles", "of", "the", "a-b", *(f"w{i}" for i in range(25))]
    phrases = ["new York City", "the of the", "los  angeles", "a a a a a", "été\t2000"]
    rows = []
    for i in range(200):
        parts = [draw.choice([draw.choice(phrases), draw.choice(vocabulary)]) + draw.choice([" ", " ", " ", ". ", "\n", ",", "\r\n"]) for _ in range(draw.randrange(90))]
        rows.append((i, "".join(parts), draw.choice(["en", "en", "fr", None])))
    return rows + [(None, None, "en"), (7, "", None), (7, "alone", "xx"), (8, "new york " * 2000, "fr")] + rows[:3]


@pytest.mark.parametrize("max_words,top,shard_bytes", [(3, 2000, 1 << 20), (3, 7, 3000), (4, 2000, 10_000)])
def test_phrases_match_brute_force(spark, max_words, top, shard_bytes):
    rows = made_up(2)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = collocations(table, max_words=max_words, top=top, shard_bytes=shard_bytes)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, max_words, 10, top)


def test_words_that_are_names_of_languages_are_counted_in_their_own(spark):
    rows = [(1, "und der " * 20, "de"), (2, "de la " * 30, None), (3, "en el " * 25, "es"), (4, "es no " * 40, "en")]
    found = collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 3, 10, 2000)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_trie_knows_exactly_the_phrases_it_was_given():
    draw = np.random.default_rng(1)
    trie, phrases = PhraseTrie(900), np.unique(np.minimum(draw.zipf(1.3, (20_000, 2)), 900) - 1, axis=0)
    heads = np.unique(phrases[:, 0])
    trie.add(np.full(len(heads), ROOT), heads)
    trie.add(trie.step(np.full(len(phrases), ROOT), phrases[:, 0]), phrases[:, 1])
    a, b = np.divmod(np.arange(900 * 900), 900)
    ends = trie.step(trie.step(np.full(len(a), ROOT), a), b)
    known = np.flatnonzero(ends != DEAD)
    assert np.array_equal(known, phrases[:, 0] * 900 + phrases[:, 1]) and len(np.unique(ends[known])) == len(phrases)
