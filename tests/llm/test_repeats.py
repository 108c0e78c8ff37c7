from collections import Counter, defaultdict

import pytest

from crewscore.llm import repeats
from tests.llm.samples import documents, frame


def expected(rows, length, keep_first, groups=None):
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    places = defaultdict(list)
    for number, text in texts.items():
        for at in range(len(text) - length + 1):
            places[groups and groups[number], text[at:at + length]].append((number, at))
    result = {}
    for number, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            found = places[groups and groups[number], text[at:at + length]]
            if (len({own for own, _ in found}) > 1 if groups else
                    len(found) > 1 and (not keep_first or min(found) != (number, at))):
                gone[at:at + length] = b"\1" * length
        runs = sum(bool(flag) and not (at and gone[at - 1]) for at, flag in enumerate(gone))
        result[number] = (bytes(b for b, flag in zip(text, gone) if not flag), len(text), sum(gone), runs)
    return result


@pytest.mark.parametrize("length,keep_first,sort_bytes", [(64, True, 2000), (64, False, 1 << 21), (200, True, 1 << 21),
                                                          (200, False, 500)])
def test_repeated_strings_are_removed(spark, monkeypatch, length, keep_first, sort_bytes):
    monkeypatch.setattr(repeats, "SORT_BYTES", sort_bytes)
    out = repeats.remove_repeats(frame(spark), length, keep_first).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in out} == expected(
        documents(), length, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_a_passage_in_many_surroundings_is_not_sorted_at_once(spark, monkeypatch, keep_first):
    by_size = repeats._by_size

    def small_grams(table):
        sizes = Counter()
        for gram, piece in zip(table.column("gram").to_pylist(), table.column("piece").to_pylist()):
            sizes[gram] += len(piece)
        assert max(sizes.values()) <= 4000
        return by_size(table)

    monkeypatch.setattr(repeats, "SORT_BYTES", 4000)
    monkeypatch.setattr(repeats, "_by_size", small_grams)
    passage = " ".join(f"passage{number}" for number in range(12))
    rows = [(number, f"{number ** 5} " * 20 + passage + f" {number ** 7}" * 20, None, None) for number in range(2, 150)]
    out = repeats.remove_repeats(frame(spark, rows), 100, keep_first).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in out} == expected(rows, 100, keep_first)


def test_groups_are_judged_apart(spark):
    text = "a sentence that is certainly longer than sixty-four bytes, and then some"
    rows = [(1, text + " one", "g", None), (2, text, "g", None), (3, text, "h", None), (4, "xy" * 90, "h", None)]
    out = repeats.remove_repeats(frame(spark, rows), 64, False, group_column="source").collect()
    assert {r.doc_id: (bytes(r.kept), r.source) for r in out} == {
        1: (b" one", "g"), 2: (b"", "g"), 3: (text.encode(), "h"), 4: (b"xy" * 90, "h")}


def test_empty_table(spark):
    assert repeats.remove_repeats(frame(spark, [])).count() == 0
