"""Near-copy groups by an LSH forest against comparison of all pairs, on small tables with odd rows."""

import re

import numpy as np
import pytest

from churnforge.llm import forest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
draw = np.random.default_rng(8)
VOCABULARY = ["".join(draw.choice(list("abcdefgé"), 4)) for _ in range(300)]


def edited(words, share):
    """The words with a share of them replaced."""
    return [draw.choice(VOCABULARY) if draw.random() < share else w for w in words]


def invented_rows():
    """Made-up texts: families of copies with ever more edits, lone texts, and odd rows."""
    texts = []
    for family in range(6):
        base = list(draw.choice(VOCABULARY, 30 + 40 * family))
        texts += [" ".join(edited(base, share)) for share in np.linspace(0, 0.15, 30)]
    texts += [" ".join(draw.choice(VOCABULARY, n)) for n in range(1, 40)]
    texts += [None, "", " \n", "one", "One", "one two", "ONE\ttwo", "one two one two one", texts[0], texts[0].upper(), " ".join(draw.choice(VOCABULARY, 20_000))]
    return [*enumerate(texts), (None, texts[40]), (None, "nobody else"), (3, texts[3]), (3, "another text of this number")]


def expected(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    out = []
    for (doc_id, _), shingles, g in zip(rows, sets, group):
        least = min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) if shingles else doc_id
        out.append((doc_id, len(shingles), least, doc_id == least))
    return sorted(out, key=repr)


@pytest.mark.parametrize("family_shingles", [4_000_000, 1_000])
def test_groups_equal_comparison_of_all_pairs(documents, monkeypatch, family_shingles):
    monkeypatch.setattr(forest, "FAMILY_SHINGLES", family_shingles)
    rows = invented_rows()
    out = forest.near_copy_groups(documents(rows))
    assert out.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, out.collect()), key=repr) == expected(rows)


def test_an_empty_table_has_no_groups(documents):
    assert forest.near_copy_groups(documents([])).count() == 0


def test_crowded_regions_are_searched_in_blocks(monkeypatch):
    monkeypatch.setattr(forest, "BLOCK", 8)
    sketch = draw.integers(0, 256, (6, forest.SIGNATURE), np.uint8)
    first = forest.relatives(np.repeat(sketch, 3, axis=0))
    assert first.tolist() == [i // 3 * 3 for i in range(18)]
    assert forest.relatives(sketch[:0]).tolist() == []


def test_links_between_asked_and_other_sets():
    sets = [np.arange(0, 100), np.arange(5, 105), np.arange(300, 400), np.arange(302, 402), np.arange(10, 110)]
    values, sizes = np.concatenate(sets), np.full(5, 100)
    asked = np.array([True, False, True, False, False])
    links = forest.link_sets(np.arange(5), values, sizes, asked)
    assert {frozenset(x) for x in links} == {frozenset({0, 1}), frozenset({0, 4}), frozenset({2, 3})}
