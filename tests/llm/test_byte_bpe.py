import os
import random

import numpy as np
import pytest

from reelkit.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole():
    """Encodes a whole text at once with the library's own entry point."""
    return byte_bpe.encoding(byte_bpe.read_ranks(RANKS)).encode_ordinary


@pytest.mark.parametrize("chunk_chars", [1 << 18, 50, 7])
def test_ids_equal_those_of_whole_texts(make_docs, odd_texts, whole, chunk_chars):
    texts = odd_texts[:-1] + [
        "a  b\n\nc \t\n d's don't 'll x'",
        "x" * 300 + " " * 200 + "\n\n" * 40 + "y",
        "1234567890" * 20 + "!?" * 60,
        "<|endoftext|> is ordinary text",
        "東京は晴れ" * 40,
    ]
    encoded = byte_bpe.encode(make_docs(texts, token_ids="old"), RANKS, "text", chunk_chars, 5)
    rows = byte_bpe.decode(encoded, RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == whole(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def cut_at_meeting_points(text, size, overlap):
    chunks = byte_bpe.overlapping_chunks(text, size, overlap)
    met = [(start, byte_bpe.meeting_point(chunk, size)) for start, chunk in chunks]
    return byte_bpe.pieces_between(text, sorted({start + at for start, at in met if at is not None}))


def test_pieces_hold_the_pre_tokens_of_the_whole_text():
    rng = random.Random(5)
    n_pieces = 0
    for _ in range(3000):
        text = "".join(rng.choice("absrel1 .''\n é。") for _ in range(rng.randrange(200)))
        pieces = cut_at_meeting_points(text, rng.randrange(4, 40), rng.randrange(3, 20))
        found = [token for _, piece in pieces for token in byte_bpe.PRE_TOKEN.findall(piece)]
        assert found == byte_bpe.PRE_TOKEN.findall(text)
        n_pieces += len(pieces)
    assert n_pieces > 10_000


def test_a_run_without_boundaries_is_one_piece_and_copied_once():
    text = "start " + "=" * 3_000_000 + " end " * 50_000
    chunks = byte_bpe.overlapping_chunks(text, 1 << 15, 1 << 8)
    assert sum(len(chunk) for _, chunk in chunks) < 1.01 * len(text)
    pieces = cut_at_meeting_points(text, 1 << 15, 1 << 8)
    assert "".join(piece for _, piece in pieces) == text
    run, *others = (len(piece) for _, piece in pieces)
    assert run > 3_000_000 and len(others) >= 7 and max(others) < 1 << 16


def test_columns_named_like_helpers_stay(make_docs):
    docs = make_docs(["word " * 20], digest="a", start="b", row="c", _digest="d")
    row = byte_bpe.encode(docs, RANKS, chunk_chars=10).first()
    assert (row.digest, row.start, row["row"], row._digest) == ("a", "b", "c", "d")


def test_long_text_and_empty_table(make_docs, odd_texts, whole):
    row = byte_bpe.encode(make_docs(odd_texts[-1:]), RANKS, chunk_chars=10_000).first()
    assert np.frombuffer(row.token_ids, "<u4").tolist() == whole(odd_texts[-1])
    assert byte_bpe.encode(make_docs([]), RANKS).count() == 0
