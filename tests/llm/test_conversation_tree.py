"""The tree of shared conversation starts against a plain dictionary of all prefixes."""

import hashlib
import re
from collections import defaultdict

import pytest

from churnforge.llm import prefixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up chat turns: a common start, many exact copies, nulls, a repeated number and a long talk.
ROWS = [(c, t, ("user", "assistant")[t % 2], f"text {t if t < 2 else c % 3} of turn") for c in range(40) for t in range(c % 5)]
ROWS += [(c, t, "user", "again and again") for c in range(100, 150) for t in range(3)]
ROWS += [(200, None, None, None), (200, 1, "user", "x"), (201, 0, None, ""), (None, 0, "user", "x"), (202, 5, "b", "x"), (202, 5, "a", "y")]
ROWS += [(203, t, "user", "long") for t in range(500)]


def expected(rows):
    talks = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            talks[c].append(((t is not None, t or 0), role or "", text or ""))
    talks = {c: [x[1:] for x in sorted(v)] for c, v in talks.items()}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(own) - 1) * len(WORD.findall(node[-1][1])) if node else 0
            leaves[node[:d]] += not children[node]
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node)).encode()).hexdigest())
                  for node, own in members.items())


@pytest.fixture
def conversations(spark):
    def build(rows):
        return spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn int, role string, text string, depth int")
    return build


@pytest.mark.parametrize("block_turns, piece", [(1 << 18, 1024), (60, 7), (3, 1)])
def test_nodes_equal_a_dictionary_of_prefixes(conversations, monkeypatch, block_turns, piece):
    monkeypatch.setattr(prefixes, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(prefixes, "PIECE", piece)
    tree = prefixes.prefix_tree(prefixes.turn_sequences(conversations(ROWS)))
    assert sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect()) == expected(ROWS)


def test_conversations_without_turns_end_in_the_root(spark):
    empty = spark.createDataFrame([(7, None), (3, [])], "conv_id bigint, turns array<struct<code: bigint, words: bigint>>")
    node, = prefixes.prefix_tree(empty).collect()
    assert node[:7] == (3, 0, None, 2, 0, 1, 0) and node.ends_sha256 == hashlib.sha256(b"3,7").hexdigest()


def test_an_empty_table_has_no_nodes(conversations):
    assert prefixes.prefix_tree(prefixes.turn_sequences(conversations([]))).count() == 0
