import pickle
import random
import re

from reelkit.llm.decontamination import NgramTable, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lowered)


def plain_hits(text, items, width):
    """Covered word positions and items hit, by comparing every window with every other."""
    doc, covered, found = words(text), set(), set()
    for item, of in items:
        w = words(of)
        n = min(width, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[i : i + n]) in windows:
                covered |= set(range(i, i + n))
                found.add(item)
    return covered, sorted(found - {None})


def test_hits_match_brute_force(spark, make_docs, odd_texts):
    rng = random.Random(1)
    vocabulary = "a B c Dé e9 東京 g".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(80)]
    items = [(str(i), " ,".join(rng.choices(vocabulary, k=rng.randrange(9)))) for i in range(12)]
    items += [("x", None), (None, "a b c a b"), ("1", "g g"), ("1", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = make_docs(texts + odd_texts[:-1], hit_items="old")
    for row in find_benchmark_passages(docs, benchmark, width=5).collect():
        covered, found = plain_hits(row.text, items, 5)
        assert {i for r in row.hit_ranges for i in range(r.start, r.end)} == covered
        assert (row.n_words, row.hit_items) == (len(words(row.text)), found)


def test_parts_of_a_benchmark_give_the_rows_of_the_whole(spark, make_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(40)]
    items = [(i, " ".join(rng.choices("abcd", k=rng.randrange(9)))) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = make_docs(texts)
    whole = find_benchmark_passages(docs, benchmark, width=5)
    parts = find_benchmark_passages(docs, benchmark, width=5, part_bytes=40)
    assert sorted(parts.collect()) == sorted(whole.collect())
    assert whole.where("size(hit_items) > 1").count()


def test_the_table_stays_small():
    words = [f"w{i % 50_000}" for i in range(200_000)]
    items = [(str(i), " ".join(words[i : i + 100])) for i in range(0, len(words), 100)]
    assert len(pickle.dumps(NgramTable(items, 10))) < 6 * sum(len(text) for _, text in items)


def test_an_empty_benchmark_hits_nothing_and_an_empty_table_has_no_rows(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    row = find_benchmark_passages(make_docs(["a b c"]), benchmark.limit(0)).first()
    assert (row.n_words, row.hit_ranges, row.hit_items) == (3, [], [])
    assert find_benchmark_passages(make_docs([]), benchmark).count() == 0
