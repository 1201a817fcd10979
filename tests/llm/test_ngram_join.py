import random
import re

import numpy as np
import pytest

from reelkit.llm import ngram_join
from reelkit.llm.components import connected_components
from reelkit.llm.ngram_join import group_by_ngrams, linked_rows


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    n = min(4, len(w))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()


def smallest_reachable(nodes, linked):
    """Smallest node that links reach from each node, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def edited(rng, tokens, times):
    tokens = list(tokens)
    for _ in range(times):
        tokens[rng.randrange(len(tokens))] = f"new{rng.randrange(10**6)}"
    return tokens


@pytest.mark.parametrize("block_rows", [2048, 8])
def test_groups_match_all_pairs(make_docs, odd_texts, monkeypatch, block_rows):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    texts = list(odd_texts) + ["a b", "A  b", "a b c d", "a b c"]
    for size in (6, 30, 80, 200):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [" ".join(edited(rng, base, rng.randrange(5))) for _ in range(14)]
    sets = dict(enumerate(map(shingles, texts)))

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both and 100 * both >= 85 * len(sets[a] | sets[b])

    expected = smallest_reachable(sets, linked)
    rows = group_by_ngrams(make_docs(texts, component_id="old")).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), expected[i]) for i in sets
    }


def test_product_finds_links_at_the_bound():
    a = np.arange(100, dtype=np.uint64)
    # 85 of 100 link; 84 of 100 do not.
    assert linked_rows([a, a[:85]], 85) == [(0, 1)]
    assert linked_rows([a, a[:84]], 85) == []


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame(
        [(5, "a b c d e"), (5, "q r s t"), (None, "a b c d e"), (7, None), (None, None)],
        "doc_id long, text string",
    )
    out = group_by_ngrams(rows).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in out) == [
        ("5", "5"), ("5", "5"), ("7", "7"), ("None", "5"), ("None", "None"),
    ]


def test_empty_table(make_docs):
    assert group_by_ngrams(make_docs([])).count() == 0


def test_components_of_random_links(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    pairs += [(1000 + i, 1001 + i) for i in range(60)] + [(5, None), (None, None), (9, 9)]
    known = {frozenset(p) for p in pairs}
    nodes = {n for a, b in pairs if a != b and None not in (a, b) for n in (a, b)}
    expected = smallest_reachable(nodes, lambda a, b: frozenset((a, b)) in known)
    links = spark.createDataFrame(pairs, "x long, y long")
    rows = connected_components(links, "x", "y").collect()
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)
