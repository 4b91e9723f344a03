"""Merkle proofs against a plain construction of the tree."""

import hashlib
from collections import defaultdict

import pytest

from churnforge.llm import merkle

#: Made-up documents: a large source, lone ones, nulls, repeated numbers, and deliberately damaged texts.
ROWS = [(i, "big", "en", i, f"text\n{i}", f"text{i}" if i % 7 == 0 else f"text\n{i}") for i in range(800)]
ROWS += [(i, f"s{i % 11}é", None, None, "x" * i, "x" * i) for i in range(40)]
ROWS += [(None, None, None, None, None, None), (5, None, "", 0, "", None), (1, "alone", "en", 1, "a:b", "a:b"), (5, "big", "en", 9, "twice", "twice"), (5, "big", "en", 9, "twice", "twice")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes):
    """The top of the nodes, and for each the siblings before and after it, level by level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run, k = nodes[place // 3 * 3: place // 3 * 3 + 3], place % 3
            paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            at[i] //= 3
        nodes = [sha("".join(nodes[j: j + 3])) for j in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for s in names:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
    built = {s: climb([leaf(r, r[4]) for r in sources[s]]) for s in names}
    root, above = climb([built[s][0] for s in names])
    out = []
    for s, upper in zip(names, above):
        for r, path in zip(sources[s], built[s][1]):
            folded = leaf(r, r[5])
            for before, after in path + upper:
                folded = sha(before + folded + after)
            siblings = "".join(b + a for b, a in path + upper)
            out.append((r[0], r[1], leaf(r, r[4]), built[s][0], root, siblings, folded, folded == root))
    return sorted(out, key=repr)


def documents(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, received_text string, root string")


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[-5:-3], ROWS[:243], ROWS[:244]], ids=["all", "one", "nulls", "one full row", "one more"])
def test_proofs_equal_a_plain_tree(spark, rows):
    out = merkle.verify_documents(documents(spark, rows))
    got = sorted(((*r[:5], bytes(r.siblings).hex(), *r[6:]) for r in out.collect()), key=repr)
    assert got == expected(rows)
    assert any(not r[-1] for r in got)


def test_an_empty_table_has_no_proofs(spark):
    assert merkle.verify_documents(documents(spark, [])).count() == 0
