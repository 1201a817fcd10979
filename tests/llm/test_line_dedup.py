import random

from pyspark.sql import functions as F

from reelkit.llm.line_dedup import (
    CHUNK,
    SHINGLE,
    _candidates,
    band_keys,
    find_duplicate_lines,
    similar,
    without_lines,
)


def shingles(line):
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def changed(rng, line, times):
    for _ in range(times):
        i = rng.randrange(len(line))
        line = line[:i] + rng.choice("xyzé東") + line[i + 1 :]
    return line


def plain_removal(texts, linked):
    """Line numbers to remove from each text, by comparing all pairs of lines."""
    lines = [
        (d, n, line) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))
        if t is not None and line.strip(" \t\r\f\v")
    ]
    root = list(range(len(lines)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(lines):
        for j in range(i):
            if linked(a[2], lines[j][2]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    removed = [[] for _ in texts]
    for i, (d, n, _) in enumerate(lines):
        if find(i) != i:
            removed[d].append(n)
    return removed


def test_finds_what_comparing_all_lines_finds(make_docs, odd_texts):
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.choice([5, 60, 200]))) for _ in range(25)]
    texts = list(odd_texts)
    for _ in range(30):
        lines = [changed(rng, rng.choice(base), rng.randrange(3)) for _ in range(5)]
        lines += ["".join(rng.choice("mnopqrst ") for _ in range(80)), " ", "the same line"]
        texts.append("\n".join(lines))
    # Equal texts under different ids are different documents.
    expected = plain_removal(
        texts, lambda a, b: 5 * len(shingles(a) & shingles(b)) >= 4 * len(shingles(a) | shingles(b))
    )
    docs = make_docs(texts, removed="old")
    rows = {r.doc_id: r for r in find_duplicate_lines(docs).collect()}
    assert [rows[i].n_lines for i in range(len(texts))] == [
        0 if t is None else len(t.split("\n")) for t in texts
    ]
    got = {(i, n) for i in rows for n in rows[i].removed}
    wanted = {(i, n) for i, numbers in enumerate(expected) for n in numbers}
    # Nothing else is removed, and MinHash misses few.
    assert got <= wanted and len(got) >= 0.97 * len(wanted)


def test_lines_are_taken_out(make_docs):
    docs = make_docs(["a first line\nthe second line", "the second line\n\nthird", None], extra="x")
    out = without_lines(docs, find_duplicate_lines(docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [
        (0, "a first line\nthe second line", "x"), (1, "\nthird", "x"), (2, None, "x"),
    ]


def test_repeated_and_null_ids_and_empty_table(spark, make_docs):
    rows = spark.createDataFrame([(None, "same"), (3, "same"), (3, "same")], "doc_id long, text string")
    out = find_duplicate_lines(rows).collect()
    assert sorted((str(r.doc_id), r.removed) for r in out) == [("3", [0]), ("None", [])]
    assert without_lines(rows, find_duplicate_lines(rows)).where(F.col("text") == "").count() == 2
    assert find_duplicate_lines(make_docs([])).count() == 0


def test_lines_hashed_together_or_alone_have_the_same_bands():
    rng = random.Random(3)
    lines = ["", "a", "b", "東京", "x" * (CHUNK + 9), *("".join(rng.choices("abc é", k=k)) for k in range(40))]
    together = band_keys(lines)
    for line, keys in zip(lines, together, strict=True):
        assert (band_keys([line])[0] == keys).all()
    assert (together[1] != together[2]).all()


def test_similarity_is_that_of_the_shingle_sets():
    rng = random.Random(4)
    lines, expected = [], []
    for _ in range(300):
        a = "".join(rng.choices("abcdé ", k=rng.choice([3, 8, 90, 150]))) * rng.choice([1, 2])
        b = changed(rng, a, rng.randrange(3))
        x, y = shingles(a), shingles(b)
        lines += [a, b]
        expected.append(5 * len(x & y) >= 4 * len(x | y))
    assert similar(lines, 0.8).tolist() == expected
    assert {*expected} == {True, False}


def test_all_lines_of_a_band_meet(spark):
    sizes = {7: 500, 8: 1, 9: 2, 10: 8, 11: 9, 12: 5}
    rows = [(band, band + 3 * i) for band, size in sizes.items() for i in range(size)]
    banded = spark.createDataFrame(rows * 2, "band long, key long")
    pairs, crowds = (frame.collect() for frame in _candidates(banded))
    met = {(r.other, r.key) for r in pairs}
    for band in {r.band for r in crowds}:
        keys = sorted(r.key for r in crowds if r.band == band)
        met |= {(a, b) for a in keys for b in keys if a < b}
    assert met == {(a, b) for band, a in rows for other, b in rows if band == other and a < b}


def test_near_copies_are_found_among_lines_with_a_common_phrase(make_docs):
    rng = random.Random(12)
    phrase = "".join(rng.choices("abcdefgh ", k=180))
    lines = [phrase + "".join(rng.choices("abcdefgh ", k=30)) for _ in range(2000)]
    # Lines have a similarity of 0.75 to each other, and of 0.92 to their own copy.
    copies = [line[:195] + "X" + line[196:] for line in lines[:1000]]
    rows = find_duplicate_lines(make_docs(["\n".join(lines), "\n".join(copies)])).collect()
    assert {r.doc_id: r.removed for r in rows} == {0: [], 1: list(range(1000))}
