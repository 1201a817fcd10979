"""Phrases against a plain count of every word sequence."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelkit.llm import collocations as co


def plain_collocations(rows, least, first):
    """What ``find_collocations`` returns, from counts of all phrases of up to four words."""
    found = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * around[p] >= 80 * a:
                continue
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture()
def texts(odd_texts):
    """Made-up texts from few words, so that phrases recur and some words lead many."""
    rng = random.Random(7)
    words = ["The", "of", "river", "bank", "café", "東京", "a\x1fb", "x", "y", "zeta"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! ", "\x0b"]
    made = [
        "".join(rng.choices(words, range(10, 0, -1))[0] + rng.choice(marks) for _ in range(rng.randrange(200)))
        for _ in range(60)
    ]
    return [(t, rng.choice(["en", "de", "en", None])) for t in made + odd_texts]


@pytest.mark.parametrize("bucket, run_bytes", [(co.BUCKET, co.RUN_BYTES), (60, 900)])
def test_matches_plain_counts(spark, monkeypatch, texts, bucket, run_bytes):
    monkeypatch.setattr(co, "BUCKET", bucket)
    monkeypatch.setattr(co, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(co, "SAMPLED", 0.5 if bucket == 60 else co.SAMPLED)
    docs = spark.createDataFrame([(t, l, 1) for t, l in texts], "text string, lang string, n long").repartition(3)
    expected = plain_collocations(texts, 5, 40)
    got = sorted(map(tuple, co.find_collocations(docs, least=5, first=40).collect()))
    assert got == expected and len(got) > 60
    if bucket == 60:
        assert co._crowded(docs.select("lang", "text").where("text is not null and lang is not null"))[1]


def test_prefix_counts_do_not_depend_on_pivots():
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 5, (500, 4)).astype(np.int32)
    rows[rows[:, 2] == 1, 3] = 0
    weights = rng.integers(1, 4, 500)
    expected = Counter()
    for row, weight in zip(rows.tolist(), weights.tolist()):
        for size in range(1, 5):
            if row[size - 1]:
                expected[tuple(row[:size])] += weight
    found = {}
    for at, length, counts in co.count_prefixes(rows, weights, np.zeros(500, int), 9):
        found |= {tuple(rows[i, :length].tolist()): n for i, n in zip(at, counts)}
    assert found == {p: n for p, n in expected.items() if n >= 9}


def test_tables_without_phrases(make_docs):
    assert co.find_collocations(make_docs([], lang="en")).count() == 0
    assert co.find_collocations(make_docs([None, "", "one two"], lang="en")).count() == 0
