"""Line-first quality rules.

Every line of a text is judged on its own: by its punctuation, by whether it
looks like a menu, and by boilerplate phrases.  Failing lines are removed, and
a document is kept if it passes the whole-text rules and has not lost too much
of its text with those lines.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame

from .text_udf import with_text_columns

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Marks that end or divide a sentence in any script.  Thai and Lao are written without.
SENTENCE_MARKS = regex.compile(r"[\p{Terminal_Punctuation}…·\p{Thai}\p{Lao}]")
SEPARATORS = regex.compile(r"[|»›•→]| [>/-] ")
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept all cookies",
    "we use cookies",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "enable javascript",
    "javascript is disabled",
    "click here to",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "skip to content",
    "back to top",
    "lorem ipsum",
)
FIELDS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, n_failed_lines long, lost_share double, kept boolean"""


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document verdict."""

    #: Share of a line's non-blank characters that may be symbols.
    max_symbol_share: float = 0.1
    #: A line of at least this many words needs some sentence punctuation.
    punctuated_from: int = 30
    #: A menu has at least this many separators, and labels no longer than this on average.
    menu_separators: int = 3
    menu_label_words: float = 3.0
    #: A boilerplate phrase fails lines of up to this many words.
    boilerplate_words: int = 40
    boilerplate: tuple[str, ...] = BOILERPLATE
    #: Share of the word characters a document may lose with its failing lines.
    max_lost_share: float = 0.3

    def failed(self, line: str) -> str | None:
        """The rule that ``line`` fails, if any; lines without a word pass."""
        n_words = len(line.encode().split())
        if not n_words:
            return None
        symbols = sum(map(line.count, SYMBOLS))
        separators = len(SEPARATORS.findall(line))
        if separators >= self.menu_separators and n_words <= self.menu_label_words * (
            separators + 1
        ) + separators:
            return "navigation"
        if symbols > self.max_symbol_share * _word_chars(line):
            return "punctuation"
        if n_words >= self.punctuated_from and not SENTENCE_MARKS.search(line):
            return "punctuation"
        if n_words <= self.boilerplate_words:
            lowered = line.lower()
            if any(phrase in lowered for phrase in self.boilerplate):
                return "boilerplate"
        return None


def _word_chars(text: str) -> int:
    return len(text) - sum(map(text.count, BLANKS))


def _repeat_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def judge(text: str | None, rules: LineRules) -> tuple:
    """Measures and verdict of one text in the order of ``FIELDS``, then the cleaned text."""
    text = text or ""
    words = text.encode().split()
    lines = text.split("\n")
    seen: set[str] = set()
    kept_lines, repeated, lost, failures = [], 0, 0, 0
    for line in lines:
        if line in seen and line.strip(BLANKS):
            repeated += 1
        seen.add(line)
        if rules.failed(line):
            failures += 1
            lost += _word_chars(line)
        else:
            kept_lines.append(line)
    word_chars = _word_chars(text)
    n_repeat = _repeat_words(words)
    base_failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    lost_share = lost / word_chars if word_chars else 0.0
    return (
        len(words),
        word_chars,
        sum(map(text.count, SYMBOLS)),
        repeated,
        n_repeat,
        base_failed,
        failures,
        lost_share,
        not base_failed and lost_share <= rules.max_lost_share,
        "\n".join(kept_lines),
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    rules: LineRules = LineRules(),
    clean_text: str | None = None,
) -> DataFrame:
    """``docs`` with the measures and the verdict of each text.

    Adds word, symbol and repetition counts, ``base_failed`` (under 10 words,
    or over 20 % of them in repeated 5-word windows), ``n_failed_lines``,
    ``lost_share`` and ``kept``.  ``clean_text`` names a column for the text
    without its failing lines.  Words are runs of characters other than ASCII
    white space.  A null or empty text has no words and is not kept; its clean
    text is empty.  Every row is judged alone, so repeated rows get equal
    verdicts; columns named like a result are replaced.
    """
    if clean_text is None:
        return with_text_columns(docs, text, lambda: lambda t: judge(t, rules)[:-1], FIELDS)
    return with_text_columns(
        docs, text, lambda: lambda t: judge(t, rules), f"{FIELDS}, `{clean_text}` string"
    )
