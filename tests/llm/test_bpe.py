"""Byte-level BPE against the tiktoken library, and round trips."""

import os
import random

import pytest
import tiktoken

from oreglint.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokens(spark):
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts():
    rng = random.Random(5)
    letters = "abcdefghij  \n\t'ßéñ汉字🙂0123456789.,!?<|>\x00\x1c\x85 ​"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", " ", "\n\n  a", "<|endoftext|>", "it's we'll I'd", "a" * 5000, "ab" * 3000 + "é" * 700,
            "word " * 4000, "  " * 900, "same", "same", *made]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, tokens):
    texts = odd_texts()
    reference = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                                  mergeable_ranks={t: i for i, t in enumerate(tokens) if t})
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    ids = frame.select("id", bpe.encoder(spark, tokens, PATTERN)("text").alias("ids"))
    rows = ids.select("id", "ids", bpe.n_ids(ids.ids).alias("n"), bpe.decoder(spark, tokens)("ids").alias("data")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.id] or ""
        want = reference.encode_ordinary(text)
        got = [int.from_bytes(r.ids[k: k + 4], "little") for k in range(0, len(r.ids), 4)]
        assert got == want, repr(text[:80])
        assert r.n == len(want) and bytes(r.data) == text.encode()
    both = frame.select("id", bpe.round_trip(spark, tokens, PATTERN)("text").alias("b")).select("id", "b.*").collect()
    assert {r.id: (r.ids, r.data) for r in both} == {r.id: (r.ids, r.data) for r in rows}


def test_empty_table(spark, tokens):
    none = spark.createDataFrame([], "id long, text string")
    assert none.select(bpe.encoder(spark, tokens, PATTERN)("text")).count() == 0
