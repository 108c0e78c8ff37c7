"""Counts byte-level BPE tokens with a finite-state transducer compiled from the merge list.

Reading a word byte by byte, the last token of what has been read is always determined: it is
the one vocabulary entry ending here whose predecessor it may stand beside.  So a state needs
only the vocabulary entries still being spelled out, each with the token before it, and every
transition carries the change in the number of tokens.  States are compiled as texts reach
them.  Long texts are read in chunks; what a chunk does to any text around it is a small map
(its open ends and the tokens between them), and the maps compose pairwise, as in a prefix scan.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession, functions as F

#: Characters read as one chunk.
CHUNK_CHARS = 1 << 16
#: Words and states kept by a worker before it starts afresh.
MAX_WORDS = 500_000
MAX_STATES = 300_000

#: The split pattern of byte-level BPE files, in which white space never follows other
#: characters within one match.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FIRST_CUT = regex.compile(r"(?<=\S)(?=\s)")
LAST_CUT = regex.compile(r"(?r)(?<=\S)(?=\s)")

_NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself where it is printable,
    else the next free one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Transducer:
    """Compiled transitions: (state, byte) to (state, change in the number of tokens)."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        letters = byte_letters()
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.ranks.setdefault(pair, rank)
            self.parts.setdefault(whole, (*pair, rank))
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        for text, token in vocabulary.items():
            if len(text) > 1 and token not in self.parts:
                continue  # no merge makes it
            node = 0
            for letter in text:
                nodes = self.trie[node]
                if (byte := letters[letter]) not in nodes:
                    nodes[byte] = len(self.trie)
                    self.trie.append({})
                    self.token_at.append(None)
                node = nodes[byte]
            self.token_at[node] = token
        self.edge = functools.lru_cache(None)(self._edge)
        self.fits = functools.lru_cache(1 << 20)(self._fits)
        self.reset()

    def reset(self) -> None:
        self.numbers = {((0, -1, 0),): 0}
        self.states = [((0, -1, 0),)]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one edge of a token while it is merged, each with the rank that ends it."""
        pieces, ends = [], _NEVER
        while True:
            pieces.append((token, ends))
            if token not in self.parts:
                return pieces[::-1]
            ends, token = self.parts[token][2], self.parts[token][side]

    def _fits(self, before: int, after: int) -> bool:
        """Whether two tokens can stand side by side: no merge across the border comes first."""
        if before < 0:
            return True
        left, right = self.edge(before, 1), self.edge(after, 0)
        i = j = 0
        while True:
            (inner, inner_end), (outer, outer_end) = left[i], right[j]
            rank = self.ranks.get((inner, outer), _NEVER)
            if rank < inner_end and rank <= outer_end and rank < _NEVER:
                return False
            if inner_end == outer_end == _NEVER:
                return True
            if inner_end <= outer_end:
                i += 1
            else:
                j += 1

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        gain, last, spelled = 0, -1, []
        for node, before, tokens in self.states[state]:
            if (child := self.trie[node].get(byte)) is None:
                continue
            if self.trie[child]:
                spelled.append((child, before, tokens))
            token = self.token_at[child]
            if token is not None and last < 0 and self.fits(before, token):
                gain, last = tokens + 1, token
        live = tuple((node, before, tokens - gain) for node, before, tokens in spelled) + ((0, last, 0),)
        number = self.numbers.get(live)
        if number is None:
            number = self.numbers[live] = len(self.states)
            self.states.append(live)
            self.moves.append({})
        self.moves[state][byte] = (number, gain)
        return number, gain

    def tokens(self, word: bytes) -> int:
        """Tokens of one word, as the split pattern gives it."""
        if len(self.states) > MAX_STATES:
            self.reset()
        state = total = 0
        for byte in word:
            state, gain = self.moves[state].get(byte) or self._compile(state, byte)
            total += gain
        return total


class _WordCounts(dict):
    """Tokens by word; what is missing is read through the transducer."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        count = self[word] = self.transducer.tokens(word.encode("utf-8", "surrogatepass"))
        return count


class TokenCounter:
    """Counts the tokens of whole texts as the library for the vocabulary file does."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        splitter = content.get("pre_tokenizer") or {}
        if (content["model"]["type"], splitter.get("type"), splitter.get("add_prefix_space"),
                content.get("normalizer")) != ("BPE", "ByteLevel", False, None):
            raise ValueError("only byte-level BPE files without normalizer or added space are read")
        special = [added["content"] for added in content["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
                                     or r"(?!)")
        self.words = _WordCounts(Transducer(
            {text: token for text, token in content["model"]["vocab"].items() if text not in special},
            content["model"]["merges"]))

    def plain(self, text: str) -> int:
        return sum(map(self.words.__getitem__, SPLIT.findall(text)))

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(open start, tokens, open end); without a sure cut the whole chunk is an open start."""
        first = FIRST_CUT.search(chunk)
        if first is None:
            return chunk, None, ""
        start, end = first.start(), LAST_CUT.search(chunk).start()
        return chunk[:start], self.plain(chunk[start:end]), chunk[end:]

    def compose(self, left: tuple[str, int | None, str], right: tuple[str, int | None, str]
                ) -> tuple[str, int | None, str]:
        if left[1] is None or right[1] is None:
            # At most one sure cut lies in the joined open text, where the two chunks meet.
            joined = self.chunk_map((left[2] if left[1] is not None else left[0]) + right[0])
            if left[1] is None and right[1] is None:
                return joined
            if right[1] is None:
                return (left[0], left[1], joined[0]) if joined[1] is None else (
                    left[0], left[1] + self.plain(joined[0]) + joined[1], joined[2])
            return (joined[0], right[1], right[2]) if joined[1] is None else (
                joined[0], joined[1] + self.plain(joined[2]) + right[1], right[2])
        return left[0], left[1] + self.plain(left[2] + right[0]) + right[1], right[2]

    def count(self, text: str) -> int:
        total = 0
        for part in self.special.split(text):
            maps = [self.chunk_map(part[at:at + CHUNK_CHARS]) for at in range(0, len(part), CHUNK_CHARS)
                    ] if len(part) > CHUNK_CHARS else [(part, None, "")]
            while len(maps) > 1:
                maps = [self.compose(*maps[at:at + 2]) if at + 1 < len(maps) else maps[at]
                        for at in range(0, len(maps), 2)]
            start, tokens, end = maps[0]
            total += self.plain(start) + (tokens or 0) + self.plain(end)
        return total + sum(1 for _ in self.special.finditer(text))


@functools.lru_cache(2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function giving the tokens of each text; a missing text has none.

    The file is read where this is called and sent to the workers (one to two megabytes), so
    they need no copy of it.  No begin, end or padding tokens are added and nothing is cut off;
    the file's special strings inside a text count as one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(definition.value)
        return pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return n_tokens
