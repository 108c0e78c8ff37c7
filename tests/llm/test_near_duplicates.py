import pytest

from crewscore.llm import near_duplicates
from crewscore.llm.components import connected_components
from tests.llm.samples import documents, frame, shingles


def expected(rows, words, percent):
    sets = {number: shingles(text, words) for number, text, *_ in rows}
    component = {number: number for number in sets}

    def root(number):
        while component[number] != number:
            number = component[number]
        return number

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {number: (len(own), root(number)) for number, own in sets.items()}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_components_equal_a_full_comparison(spark, words, percent):
    out = near_duplicates.near_duplicates(frame(spark), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected(documents(), words, percent)
    assert len(out) == len(documents())


def test_chains_and_crowds(spark):
    """Neighbours in a chain are alike, its ends are not; a crowd shares a beginning only."""
    words = [f"w{number}" for number in range(200)]
    chain = [(number, " ".join(words[number * 4:number * 4 + 60]), None, None) for number in range(25)]
    crowd = [(100 + number, " ".join(["same"] * 3 + words[:9] + [f"x{number}y{at}" for at in range(number % 7)]),
              None, None) for number in range(60)]
    out = near_duplicates.near_duplicates(frame(spark, chain + crowd), 2, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected(chain + crowd, 2, 80)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0
    rows = [(None, "a b c", None, None), (4, "a b c", None, None), (5, None, None, None)]
    out = near_duplicates.near_duplicates(frame(spark, rows), 2).collect()
    assert {(r.doc_id, r.component_id) for r in out} == {(None, None), (4, None), (5, 5)}


def test_long_chain_of_links(spark):
    links = [(number + 1, number) for number in range(299)] + [(900, 901)]
    out = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in out} == {number: 0 for number in range(300)} | {900: 900, 901: 900}
