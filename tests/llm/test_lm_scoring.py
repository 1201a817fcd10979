import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelkit.llm.lm_scoring import score_by_target, text_scores


def sentence(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)
    kinds = {True: ["ba", "lo", "mi", "ter"], False: ["xq", "ba", "zu", "krr"]}
    rows = [(i, sentence(rng, kinds[i % 2 == 0]), i % 2 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    # Half of the good texts carry no label and are held out.
    docs = docs.withColumn("label", F.when(F.col("doc_id") < 200, F.col("good")))
    scored = score_by_target(docs, "label").where("doc_id >= 200").collect()
    assert sum((r.loss_difference < 0) == r.good for r in scored) >= 0.99 * len(scored)


def test_texts_of_the_same_words_in_another_order_are_told_apart(spark):
    # All words begin and end alike, so no run of three characters tells the kinds apart.
    phrases = {True: ["abba acca", "adda affa"], False: ["abba affa", "adda acca"]}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(phrases[i % 2 == 0], k=40)), i % 2 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    docs = docs.withColumn("label", F.when(F.col("doc_id") < 100, F.col("good")))
    scored = score_by_target(docs, "label").where("doc_id >= 100").collect()
    good, other = ([r.loss_difference for r in scored if r.good == kind] for kind in (True, False))
    assert max(good) < 0 < min(other)


def plain_losses(texts, vocabulary, strength, scale=1.0):
    """Loss of a word after another, from counts kept in dictionaries."""
    runs = [["", *text.split(), ""] for text in texts]
    pairs = Counter(pair for run in runs for pair in zip(run, run[1:]))
    words = Counter(word for run in runs for word in run[1:])

    def loss(before, word):
        p = (scale * words[word] + strength / vocabulary) / (scale * words.total() + strength)
        return -math.log2((scale * pairs[before, word] + strength * p) / (scale * words[before] + strength))

    return loss, words.total()


TEXTS = ["the cat sat on the mat", "the cat ran", "a dog ran on", "the the the", "a cat", "on a mat", "dog ran"]


@pytest.mark.parametrize("texts", [TEXTS, [*TEXTS, *TEXTS[:4], *TEXTS[1:3]]], ids=["distinct", "copies"])
def test_scores_match_plain_counts(make_docs, texts):
    docs = make_docs([*texts, None, "", " "]).withColumn("wanted", F.col("doc_id") % 2 == 0)
    halves = {r[0]: r[1] for r in docs.select("doc_id", F.expr("pmod(xxhash64(text), 2)")).collect()}
    vocabulary = len({w for t in texts for w in t.split()}) + 1
    rows = {r.doc_id: r for r in score_by_target(docs, "wanted", strength=2.0).collect()}
    for i, text in enumerate(texts):
        rest = {j: t for j, t in enumerate(texts) if halves[j] != halves[i]}
        wanted = [t for j, t in rest.items() if j % 2 == 0]
        target, n_target = plain_losses(wanted, vocabulary, 2.0)
        _, n_all = plain_losses(rest.values(), vocabulary, 2.0)
        corpus, _ = plain_losses(rest.values(), vocabulary, 2.0, n_target / n_all)
        run = ["", *text.split(), ""]
        each = [target(*pair) - corpus(*pair) for pair in zip(run, run[1:])]
        assert rows[i].n_tokens == len(run) - 2
        assert rows[i].loss_difference == pytest.approx(sum(each) / len(each), abs=1e-9)


def test_null_empty_and_unlabelled(make_docs, odd_texts):
    docs = make_docs(odd_texts, n_tokens="old").withColumn("wanted", F.lit(None).cast("boolean"))
    rows = score_by_target(docs, "wanted").collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        if "東京" in (r.text or ""):
            assert r.n_tokens == 13
        else:
            assert r.n_tokens == len((r.text or "").split())
        assert r.loss_difference == (pytest.approx(0, abs=1e-5) if (r.text or "").strip() else None)
    assert score_by_target(docs.limit(0), "wanted").count() == 0


def test_a_single_text_meets_no_counts_but_its_own(make_docs):
    docs = make_docs(["one text alone"]).withColumn("wanted", F.lit(True))
    (row,) = score_by_target(docs, "wanted").collect()
    assert (row.n_tokens, row.loss_difference) == (3, pytest.approx(0))


def test_packed_texts_stay_where_they_are_scored(make_docs):
    docs = make_docs(TEXTS)
    labels = docs.select(F.xxhash64("text").alias("text_hash"), F.lit(True).alias("wanted"))
    plan = text_scores(docs, labels, "wanted")._jdf.queryExecution().executedPlan().toString()
    _, scored, sources = plan.partition("FlatMapCoGroupsInArrow")
    # Only the counts travel to the texts.
    assert scored and sources.count("Exchange ") == 1
