import os
import random

import pytest
from tokenizers import Tokenizer

from crewscore.llm import token_count
from tests.llm.samples import documents, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    with open(FILE, encoding="utf-8") as file:
        return token_count.TokenCounter(file.read())


@pytest.mark.parametrize("chunk_chars", [1, 5, 1 << 16])
def test_counts_equal_the_library(counter, monkeypatch, chunk_chars):
    monkeypatch.setattr(token_count, "CHUNK_CHARS", chunk_chars)
    library, rng = Tokenizer.from_file(FILE), random.Random(3)
    pool = "abcdeghilnorst  \n\t'’0123.,!?-_=()éüß日本語ёж😀 　"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += [library.decode([rng.randrange(50256) for _ in range(12)]) for _ in range(500)]
    texts += ["", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", " " * 50, "don't", "a" * 5000]
    texts += [text or "" for _, text, *_ in documents()]
    wanted = [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(text) for text in texts] == wanted


def test_counts_stay_right_when_the_caches_start_afresh(counter, monkeypatch):
    text = " ".join(str(number * 7919) + "words" for number in range(300))
    wanted = counter.count(text)
    monkeypatch.setattr(token_count, "MAX_WORDS", 10)
    monkeypatch.setattr(token_count, "MAX_STATES", 10)
    assert counter.count(text) == wanted


def test_column_function(spark):
    count = token_count.token_counter(spark, FILE)
    rows = frame(spark).select("text", count("text").alias("n")).collect()
    assert all(r.n == 0 for r in rows if not r.text) and any(r.n for r in rows)
