"""The jobs over a folder of tables, against plain statements of what their columns hold."""

import hashlib
import math
import os
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from crewscore.llm import jobs
from tests.llm.samples import documents, frame, word_list

digest = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    frame(spark).write.parquet(f"{path}/documents.parquet")
    return path


def test_line_dedup(spark, folder):
    plain = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(plain)
    lines = {number: (text or "").split("\n") for number, text, *_ in documents()}
    holders = defaultdict(set)
    for number, own in lines.items():
        for line in own:
            holders[key(line)].add(number)
    goes = lambda number, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and number < max(holders[key(line)])
    expected = {}
    for number, own in lines.items():
        kept = [line for line in own if not goes(number, line)]
        expected[number] = (len(own), len(own) - len(kept), digest("\n".join(kept).encode()))
    assert {row[0]: tuple(row[1:4]) for row in jobs.line_dedup(spark, folder).collect()} == expected


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    expected = {number: (len((text or "").encode()), count(text or ""), count(text or "") > 1024)
                for number, text, *_ in documents()}
    assert {row[0]: tuple(row[1:4]) for row in jobs.token_counts(spark, folder).collect()} == expected


def test_text_scores_learn_from_the_right_documents(spark, folder):
    tokens = {number: [*word_list(text), None] for number, text, *_ in documents()}
    held_out = {number: crc32(str(number).encode()) % 7 == 2 for number in tokens}
    counts = Counter(token for number, own in tokens.items() if not held_out[number] for token in own)
    total = sum(counts.values())
    base = lambda own: sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own)
    for row in jobs.text_scores(spark, folder).collect():
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[row.doc_id], len(own), sum(token in counts for token in own), total)
        assert row.base_score == pytest.approx(base(own)) and row.score <= 0
