"""The language of a text, by a small convolutional network over its bytes.

The network reads a window of ``WINDOW`` bytes: every byte becomes a short
vector, filters over two, three and four bytes slide along the window, each
keeps its strongest response, and a softmax turns these into chances.  It is
trained here, with NumPy, on passages of labelled texts.  A text is cut into
windows from end to end, so all of it counts, and its score is the mean over
them, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
BYTE_SIZE = 8
WIDTHS = (2, 3, 4)
FILTERS_OF_EACH_WIDTH = 12
#: Windows that the network reads at once.
STEP = 64
PASSAGES_OF_EACH_TEXT = 4
NO_LANGUAGE = "und"


@dataclass
class LanguageNetwork:
    """Weights of the network; a filter narrower than the widest ends in zeros."""

    languages: list[str]
    byte_vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each filter answers at each place of every window, and what it read there."""
        vectors = self.byte_vectors[windows].reshape(len(windows), -1)
        read = sliding_window_view(vectors, max(WIDTHS) * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]
        return read @ self.filters, read

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Logarithm of each language's chance, a row for each window."""
        strongest = self.responses(windows)[0].max(axis=1) + self.filter_bias
        return _log_softmax(np.maximum(strongest, 0) @ self.output + self.output_bias)


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def sample_passages(
    docs: DataFrame,
    language: str,
    text: str = "text",
    per_language: int = 1000,
    max_languages: int = 256,
) -> list[tuple[str, str]]:
    """Up to ``per_language`` passages of each language, as ``(language, passage)``.

    The sample is bounded, whatever the size of the table: passages are dealt
    into that many bins a language by a hash, one stays in each, and only the
    ``max_languages`` commonest languages take part.  Copies of a text share
    their bins, so they cannot fill the sample.  Rows without a language or a
    text are left out.
    """
    place = F.pmod("key", F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    passages = (
        docs.select(F.col(language).alias("language"), F.col(text).alias("text"))
        .where("language is not null and length(text) > 0")
        .withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(PASSAGES_OF_EACH_TEXT))))
        .withColumn("key", F.xxhash64("i", "text"))
        .withColumn("passage", F.substring("text", place.cast("int"), F.lit(2 * WINDOW)))
        .groupBy("language", F.pmod("key", F.lit(per_language)).alias("bin"))
        .agg(F.min(F.struct("key", "passage")).alias("first"), F.count(F.lit(1)).alias("n"))
    )
    commonest = passages.groupBy("language").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "language")
    sample = passages.join(F.broadcast(commonest.limit(max_languages).select("language")), "language")
    return sorted((r.language, r.passage) for r in sample.select("language", "first.passage").collect())


def train_network(
    passages: list[tuple[str, str]],
    steps: int = 800,
    batch: int = 64,
    rate: float = 0.01,
    seed: int = 0,
) -> LanguageNetwork:
    """A network trained on ``(language, passage)`` pairs, every language equally often.

    Windows start at a random byte of their passage, and one in four is short,
    so short texts are known too.  Steps follow Adam.  Without passages every
    text is ``und``.
    """
    random = np.random.default_rng(seed)
    languages = sorted({language for language, _ in passages}) or [NO_LANGUAGE]
    texts = {language: [] for language in languages}
    for language, passage in passages:
        texts[language].append(np.frombuffer(passage.encode(), np.uint8))
    shape = (max(WIDTHS), BYTE_SIZE, len(WIDTHS), FILTERS_OF_EACH_WIDTH)
    used = np.arange(max(WIDTHS))[:, None] < np.array(WIDTHS)
    used = np.broadcast_to(used[:, None, :, None], shape).reshape(shape[0] * shape[1], -1)
    n_filters = used.shape[1]
    net = LanguageNetwork(
        languages,
        random.normal(0, 0.5, (256, BYTE_SIZE)).astype(np.float32),
        (random.normal(0, 0.2, used.shape) * used).astype(np.float32),
        np.zeros(n_filters, np.float32),
        random.normal(0, 0.2, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [net.byte_vectors, net.filters, net.filter_bias, net.output, net.output_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    if not passages:
        return net
    for step in range(1, steps + 1):
        windows, wanted = np.zeros((batch, WINDOW), np.uint8), random.integers(len(languages), size=batch)
        for row, number in zip(windows, wanted):
            known = texts[languages[number]]
            text = known[random.integers(len(known))]
            start = random.integers(max(1, len(text) - WINDOW + 1))
            size = random.integers(12, WINDOW) if random.random() < 0.25 else WINDOW
            part = text[start : start + size]
            row[: len(part)] = part
        gradients = _gradients(net, windows, wanted)
        gradients[1] *= used
        for w, g, mean, square in zip(weights, gradients, means, squares):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: LanguageNetwork, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy, in the order of the weights."""
    responses, read = net.responses(windows)
    place = responses.argmax(axis=1)
    rows = np.arange(len(windows))[:, None]
    pooled = np.maximum(responses[rows, place, np.arange(place.shape[1])] + net.filter_bias, 0)
    error = np.exp(_log_softmax(pooled @ net.output + net.output_bias))
    error[np.arange(len(wanted)), wanted] -= 1
    error /= len(wanted)
    # Only the strongest place of a filter takes part in the result.
    back = (error @ net.output.T) * (pooled > 0)
    filters = np.einsum("bf,bfr->rf", back, read[rows, place])
    by_byte = (back[..., None] * net.filters.T).reshape(-1, BYTE_SIZE)
    at = windows[rows[..., None], place[..., None] + np.arange(max(WIDTHS))].ravel()
    bytes_ = np.stack([np.bincount(at, column, 256) for column in by_byte.T], axis=1)
    return [bytes_.astype(np.float32), filters, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``texts``, the text that each comes from, and how many bytes it has."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(counts)])
    flat = np.zeros(starts[-1] * WINDOW, np.uint8)
    sizes = np.full(starts[-1], WINDOW, np.float64)
    for text, start, count in zip(texts, starts, counts):
        if count:
            flat[start * WINDOW : start * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
            sizes[start + count - 1] = len(text) - (count - 1) * WINDOW
    return flat.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts), sizes


def _with_letters(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, empty where they are null or have no letter."""
    values = (value.as_py() or "" for value in texts)
    return [value.encode() if any(map(str.isalpha, value)) else b"" for value in values]


def predict_languages(docs: DataFrame, net: LanguageNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the chance that the network gives it.

    A text that is null or has no letter is ``und`` with a score of 0.  Whole
    texts are read, however long.  Columns named like a result are replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = _with_letters(batch)
            windows, rows, sizes = _windows(texts)
            sums = np.zeros((len(texts), len(net.languages)))
            for start in range(0, len(windows), STEP):
                part = slice(start, start + STEP)
                np.add.at(sums, rows[part], net.log_chances(windows[part]) * sizes[part, None])
            lengths = np.maximum([len(t) for t in texts], 1)
            chances = np.exp(_log_softmax(sums / lengths[:, None])) if len(texts) else sums
            known = np.array([bool(t) for t in texts], bool)
            names = np.array(net.languages, object)[chances.argmax(axis=1)]
            # Single precision varies with a text's place in the batch; equal texts shall score alike.
            scores = np.round(chances.max(axis=1), 6)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(np.where(known, names, NO_LANGUAGE), pa.string()),
                    pa.array(np.where(known, scores, 0.0)),
                ],
                ["lang_pred", "score"],
            )

    found = F.arrow_udf(run, "lang_pred string, score double").asNondeterministic()
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), found(F.col(text)).alias("found"))
    return own.select("row.*", "found.*")
