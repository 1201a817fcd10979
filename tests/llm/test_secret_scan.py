import math
import random
import string
from collections import Counter

from reelkit.llm.secret_scan import find_secrets, random_parts

# Credentials in this file are made up for the tests.
KEY = "AKIA" + "Q7RZ2MXN4TB8WLC5"
MIXED = "q8Zt3LwP0xVb7NcR5yKd1HgF"


def spans(row):
    return [(s.kind, s.start, s.end) for s in row.secret_spans]


def test_known_formats(make_docs):
    texts = [
        'set API_KEY = "abcdefabcdef" now',
        "token=short secret:alsoshort password: token: abcdefghijklmnop",
        f"id {KEY} and {KEY[:17]}",
        "é deadbeefdeadbeef deadbeefdeadbee",
        None,
        "",
        "ſecret=abcdefabcdef",
    ]
    rows = sorted(find_secrets(make_docs(texts, secret_spans="old")).collect(), key=lambda r: r.doc_id)
    assert spans(rows[0]) == [("assign", 4, 27)]
    assert spans(rows[1]) == []
    assert spans(rows[2]) == [("access", 3, 23)]
    assert spans(rows[3]) == [("hex", 2, 18)]
    assert [spans(r) for r in rows[4:]] == [[], [], []]


def test_random_strings_are_found_and_allowed_ones_are_not(make_docs):
    texts = [
        f"see {MIXED} here",
        "see 123e4567-E89B-12d3-a456-426614174000 here",
        "a donaudampfschifffahrtsgesellschaftskapitaen sails",
        f"see EXAMPLE{MIXED} here",
        "call 0044-1234-5678-9012-3456-789",
    ]
    rows = sorted(find_secrets(make_docs(texts)).collect(), key=lambda r: r.doc_id)
    assert spans(rows[0]) == [("random_text", 4, 4 + len(MIXED))]
    assert [spans(r) for r in rows[1:]] == [[], [], [], []]
    assert spans(find_secrets(make_docs([texts[3]]), allowed=()).first())


def test_sliding_entropy_matches_recounting():
    rng = random.Random(3)
    for _ in range(60):
        alphabet = rng.choice([string.hexdigits, string.ascii_letters + string.digits, "aab"])
        value = "".join(rng.choice(alphabet) for _ in range(rng.randrange(20, 90)))
        inside = set()
        for i in range(len(value) - 19):
            counts = Counter(value[i : i + 20]).values()
            if -sum(c / 20 * math.log2(c / 20) for c in counts) >= 3.5 - 1e-12:
                inside |= set(range(i, i + 20))
        assert {i for a, b in random_parts(value, 20, 3.5) for i in range(a, b)} == inside


def test_slashes_do_not_hide_random_strings(make_docs):
    rng = random.Random(9)
    base64 = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(base64, k=340)) for _ in range(50)]
    assert sum(key.count("/") >= 3 for key in keys) > 25
    texts = [*keys, f"com/services/T1/B2/{MIXED}", "usr/share/Documents/Letters/2019/old/letters/to/the/editor"]
    rows = sorted(find_secrets(make_docs(texts)).collect(), key=lambda r: r.doc_id)
    assert all(sum(s.end - s.start for s in r.secret_spans) > 300 for r in rows[:50])
    # The stretch may take in path parts before the token.
    assert any(s.start <= 19 and s.end == 19 + len(MIXED) for s in rows[50].secret_spans)
    assert spans(rows[51]) == []


def test_letters_of_one_case_with_digits(make_docs):
    rng = random.Random(2)
    lower = ["".join(rng.choices(string.ascii_lowercase + string.digits, k=36)) for _ in range(50)]
    upper = ["".join(rng.choices(string.ascii_uppercase + "234567", k=32)) for _ in range(50)]
    texts = [*lower, *upper, f"key-{lower[0]}", "the-10-best-films-of-the-year-2019", "CHAPTER-12-THE-RETURN-OF-THE-KING"]
    rows = sorted(find_secrets(make_docs(texts)).collect(), key=lambda r: r.doc_id)
    assert all(r.secret_spans for r in rows[:101])
    assert [spans(r) for r in rows[101:]] == [[], []]


def test_long_text_of_hexadecimal_lines(make_docs):
    # Invented digests: every line is a known format, and random as well.
    rng = random.Random(4)
    lines = ["%064x" % (rng.getrandbits(256) | 1 << 255) for _ in range(60_000)]
    (row,) = find_secrets(make_docs(["\n".join(lines)])).collect()
    assert spans(row) == [("hex", 65 * i, 65 * i + 64) for i in range(len(lines))]
