"""Small document tables for the tests of the text operators; all texts are made up here."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, n_chars long"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHARED = "This line stands in many of the documents.\n"


def documents(seed: int = 7, count: int = 60) -> list[tuple]:
    """Prose with copies, near copies, shared lines and passages, odd characters and odd rows."""
    rng = random.Random(seed)
    words = ["one", "Two", "three", "éclair", "ÉTÉ", "naïve", "zeta", "日本", "alpha", "Beta", "of", "the", "a", "and"]
    passage = " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(60))
    texts: list[str | None] = []
    for number in range(count):
        text = "".join(rng.choice(words) + rng.choice(["", "", str(rng.randrange(99))]) + rng.choice(" \t  \n")
                       for _ in range(rng.randrange(1, 200)))
        if number % 4 == 0:
            text += "\n  " + SHARED
        if number % 7 == 0:
            text += passage
        if number % 5 == 0 and number:
            text = texts[rng.randrange(number)] or ""
            if number % 10 == 0:
                text = text.replace(" ", " changed ", 1)
        texts.append(text)
    texts += [None, "", " ", "\n\n", "of the", "of  the", "a" * 700, "ab" * 400, "x", (SHARED * 30)]
    return [(3 * number - 5, text, None if number % 9 == 0 else f"s{number % 3}", None)
            for number, text in enumerate(texts)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)


def word_list(text: str | None) -> list[str]:
    return [word for word in re.split("[ \t-\r]+", (text or "").translate(A_TO_Z)) if word]


def shingles(text: str | None, size: int) -> set[tuple]:
    own = word_list(text)
    if len(own) < size:
        return {tuple(own)} if own else set()
    return {tuple(own[at:at + size]) for at in range(len(own) - size + 1)}
