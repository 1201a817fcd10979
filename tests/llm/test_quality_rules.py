import re
from collections import Counter

import pytest

from reelkit.llm.quality_rules import LineRules, apply_quality_rules

GOOD = "The ship left the harbour at dawn, and the crew slept. Nobody saw it return that night."


def plain_measures(text):
    """The counts, straight from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = (text or "").split("\n")
    copies = sum(
        bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)
    )
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, copies, len(repeated)


def test_measures_match_their_definitions(make_docs, odd_texts):
    texts = odd_texts[:-1] + [
        "a b c d e\na b c d e\nx | y & z\n\n\n \n \n",
        "one two three four five six " * 4,
        "a a a a a a a a",
        "w\x1fx y\x85z \x0b\x0c q",
    ]
    rows = apply_quality_rules(make_docs(texts)).collect()
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == plain_measures(row.text), row.text
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert row.base_failed == failed
        assert not (failed and row.kept)


@pytest.mark.parametrize(
    "line, rule",
    [
        (GOOD, None),
        ("", None),
        ("Home | News | Sport | Weather | About us", "navigation"),
        ("Buy$$$ now*** and%%% save&&& big###", "punctuation"),
        ("word " * 40, "punctuation"),
        ("© 2020 Example Ltd. All rights reserved.", "boilerplate"),
    ],
)
def test_each_line_rule(line, rule):
    assert LineRules().failed(line) == rule


def test_document_losing_too_much_is_rejected(make_docs):
    menus = ["Home | News | Sport | Blog", "Cars | Boats | Planes | Trains | Bikes | Walks | Maps"]
    texts = [f"{GOOD}\n{menus[0]}", "\n".join([GOOD, *menus]), None]
    rows = apply_quality_rules(make_docs(texts, kept="old"), clean_text="clean").collect()
    assert [r.kept for r in sorted(rows, key=lambda r: r.doc_id)] == [True, False, False]
    assert {r.clean.strip() for r in rows} == {GOOD, ""}


def test_empty_table(make_docs):
    assert apply_quality_rules(make_docs([])).count() == 0


@pytest.mark.parametrize(
    "line",
    ["ሰላም ለሁሉም ሰው " * 13 + "ነው።", "བཀྲ་ཤིས བདེ་ལེགས " * 20 + "།", "สวัสดี ชาวโลก " * 20, "မင်္ဂလာပါ ကမ္ဘာ " * 20 + "။"],
)
def test_long_lines_of_any_script_pass(line):
    assert LineRules().failed(line) is None
    assert LineRules().failed("word " * 40) == "punctuation"
