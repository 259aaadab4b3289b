"""Quality measurements and policies against plain Python, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from rillet.llm import quality_rules as rules

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    words = re.findall(WORD, text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["a", "b", "c", "ä#", "漢\xa0字", "𝒳", "LOUD!!", "<p>", "plain", "text"]
    out = [None, "", " \n\t\v\f\r", "one", "a b c d e", "a a a a a a", "a b c d e a b c d e", "x\n\nx\n x\nx", " lead and trail "]
    out += ["".join(w + rng.choice([" ", "  ", "\n"]) for w in rng.choices(words[: rng.choice([2, 4, 10])], k=rng.randrange(80))) for _ in range(60)]
    return out + [" ".join(rng.choices(words, k=20000))]


def test_measurements(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "one", "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, failures int").repartition(3)
    got = rules.ledger(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r[1:6]) for r in got} == {i: measured(t) for i, t in enumerate(texts)}
    assert rules.ledger(docs.limit(0)).count() == 0


def test_policies_and_ablations(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    texts = {1: clean, 2: "too short", 3: clean + " |" * 9, 4: "same words said again " * 9, 5: "# # #", 6: None}
    judged = rules.ledger(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).checkpoint()

    def kept(version):
        return {r.doc_id for r in judged.where(rules.passes(version)).collect()}

    assert kept(1) == {1, 3} and kept(2) == kept(3) == {1}
    found = {(r.version, r.rule): tuple(r)[2:] for r in rules.ablations(judged).collect()}
    assert len(found) == sum(map(len, rules.POLICIES.values()))
    for (version, rule), (failed, dropped, without) in found.items():
        others = [r for r in rules.POLICIES[version] if r != rule]
        rows = judged.collect()
        assert failed == sum(bool(r.failures & rules.mask((rule,))) for r in rows)
        assert dropped == len(texts) - len(kept(version))
        assert without == sum(bool(r.failures & rules.mask(tuple(others))) for r in rows)
    empty = rules.ablations(judged.limit(0)).collect()
    assert len(empty) == len(found) and all(tuple(r)[2:] == (0, 0, 0) for r in empty)
