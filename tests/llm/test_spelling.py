"""Spelling variants against a brute-force version. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from shopline.llm.spelling import spelling_variants, text_words


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up(seed: int) -> list[str]:
    draw = random.Random(seed)
    out = []
    for _ in range(60):
        word = "".join(draw.choice("aeinrstéßÿ") for _ in range(draw.randrange(6, 12)))
        out += [word] * draw.randrange(1, 400)
        for _ in range(8):
            i = draw.randrange(len(word))
            out += [draw.choice([word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + "e" + word[i + 1 :]])] * draw.randrange(1, 30)
    out += ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 20 + ["aaaaaaaaa"] * 200 + ["b" * 300] * 2 + ["b" * 301] * 2 + ["c" + "b" * 300] * 3
    return out


@pytest.mark.parametrize("branch_words", [5, 40, 100_000])
def test_variants_match_brute_force(spark, branch_words):
    rows = made_up(3)
    n = {w: c for w, c in Counter(rows).items() if c >= 2 and len(w) >= 7}
    form, near = {}, {}
    for word in n:
        near[word] = [w for w in n if one_apart(word, w)]
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
    expected = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    table = spark.createDataFrame([(w,) for w in [*rows, None, None, ""]], "word string")
    found = [(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table, branch_words=branch_words).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r != f and f for _, f, r, *_ in found)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßenbahn, STRAßENBAHN-x sixsix"), (None, "seventy7seventy"), (3, None), (4, "")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in text_words(docs).collect()) == [(0, "seventy"), (0, "seventy"), (1, "straßenbahn"), (1, "straßenbahn")]
    assert spelling_variants(text_words(docs.limit(0))).count() == 0
