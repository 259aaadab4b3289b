"""Near words and their usual forms against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

import pytest

from rillet.llm.spelling import letter_runs, near_words, spelling_variants


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    out = {"aaaaaaa", "aaaaaaaa", "aaaaaab", "baaaaaa", "a" * 300, "a" * 299 + "b", "éèéèéèé", "èéèéèéè", "éèéèéè"}
    for _ in range(150):  # few letters, so that pairs repeat and tie
        word = "".join(rng.choices("abcé", k=rng.randrange(7, 10)))
        at = rng.randrange(len(word))
        out |= {word, word[:at] + word[at + 1 :], word[:at] + rng.choice("abcz") + word[at:], word[:at] + "b" + word[at + 1 :]}
    return sorted(out)


def test_near_words(spark, words):
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_forms_and_roots(spark, words):
    rng = random.Random(9)
    runs = [w for w in words for _ in range(rng.choice([1, 2, 3, 30, 400]))]
    runs += ["letters"] * 500 + ["leters"] * 50 + ["lettters"] * 50 + ["letttters"] * 5 + ["singleton", None]
    counts = {w: n for w, n in Counter(runs).items() if w and len(w) >= 7 and n >= 2}
    form, near = {}, {w: [v for v in counts if one_apart(w, v)] for w in counts}
    for w, n in counts.items():
        usual = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = usual if usual and counts[usual] >= 10 * n else None
    got = spelling_variants(spark.createDataFrame([(r, 1) for r in runs], "run string, word int").repartition(3)).collect()
    assert {r.word for r in got} == set(counts) and len(got) == len(counts)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near) == (form[r.word], root, counts[r.word], len(near[r.word]))
        assert r.form_n == (counts[r.form] if r.form else None)
    assert {r.word: r.root for r in got}["letttters"] == "letters"
    assert spelling_variants(spark.createDataFrame([], "run string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "The ÉTÉ-ünd x1y×z"), (2, None), (3, "")], "doc_id bigint, text string")
    assert [r.run for r in letter_runs(docs).collect()] == ["the", "ÉtÉ", "ünd", "x", "y×z"]
