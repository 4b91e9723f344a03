"""The corpus operations against plain Python versions, on small tables with odd rows."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnforge.llm import extraction, jaccard, language_model, lexicon, linequality, packing, repeats, rules, sharding
from churnforge.llm.bpe import BytePairEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdefgé"), 5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


BASE = prose(300, 1)
PASSAGE = prose(60, 2)
#: Invented rows: near copies, exact copies, a shared passage, short, blank, empty and null texts.
ROWS = [(1, BASE), (2, BASE.replace(" ", "  ")), (3, BASE + " " + prose(10, 3)), (4, BASE.upper()), (5, prose(200, 4) + "\n" + PASSAGE),
        (6, PASSAGE + " " + prose(150, 5)), (7, "one two"), (8, "One two"), (9, ""), (10, None), (11, " \t\n"), (12, prose(9000, 6)),
        (None, BASE), (1, BASE), (13, "word " * 90), (14, prose(30, 7) + " " + prose(30, 7)), (15, "\x1cé 日本 <|endoftext|> 's")]


def test_shards_are_equal_and_gapless(documents):
    out = sharding.shuffle_into_shards(documents(ROWS), 5, seed=3)
    assert out.columns == ["doc_id", "text", "kept", "shard", "slot"]
    rows = out.collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert sorted(map(len, shards.values())) == [3, 3, 3, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert Counter(r.text for r in rows) == Counter(t for _, t in ROWS)
    assert sharding.shuffle_into_shards(documents([]), 5).count() == 0


def test_hypergeometric_has_the_right_moments_and_sums():
    draw = np.random.default_rng(0)
    got = [sharding.hypergeometric(draw, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(got) - 6) < 0.05 and abs(np.var(got) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    matrix = np.array(sharding.communication_matrix([7, 0, 10**10, 3], 4, 1))
    assert matrix.sum(axis=1).tolist() == [7, 0, 10**10, 3] and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizers_library(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    draw = np.random.default_rng(9)
    texts = ["".join(draw.choice(list("ab 'sltrevmd.\n1éΣ "), draw.integers(1, 30))) for _ in range(800)]
    texts += [t or "" for _, t in ROWS] + ["a" * 999, "x　y \x85", "don't 's ''ll", "<|endoftext|>a<|endoftext|>"]
    ids, counts = BytePairEncoder(path).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_lexicon_encodes_exactly_and_decodes_back(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = lexicon.encode_documents(documents(ROWS), path, share=1e-3).collect()
    got = sorted((str(r.doc_id), r.token_ids, r.decoded_text) for r in rows)
    assert got == sorted((str(i), library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in ROWS)
    assert lexicon.encode_documents(documents([]), path).count() == 0


def test_transducer_finds_its_words_only():
    words = sorted({w.encode() for w in VOCABULARY} | {b"a", b"ab", b"abc"})
    ids = np.arange(len(words), dtype=np.int32)
    found = lexicon.Transducer(lexicon.compile_transducer(words, ids, np.ones(len(words), np.int64)))
    asked = [*words, b"b", b"abcd", b"", b"zz"]
    ends = np.cumsum([len(w) for w in asked])
    numbers = found.numbers(np.frombuffer(b"".join(asked), np.uint8), np.concatenate(([0], ends))[:-1], ends)
    assert numbers.tolist() == [*range(len(words)), -1, -1, -1, -1]


def test_packing_places_every_token_once(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents(ROWS), path, 512).collect()
    want = Counter()
    for i, t in ROWS:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 512):
            want[i, k // 512, k, len(ids[k: k + 512]), zlib.crc32(ids[k: k + 512])] += 1
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces) == want
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert packing.pack_documents(documents([]), path, 512).count() == 0


def test_plan_is_near_the_least_number_of_sequences():
    lengths = np.clip(np.random.default_rng(2).lognormal(6, 1, 20_000).astype(int), 1, 4096)
    plan = packing.SequencePlan(dict(Counter(lengths.tolist())), 4096)
    assert not plan.left.any() and sum(r[2] for r in plan.runs) == len(lengths)
    assert plan.sequences <= 1.01 * lengths.sum() / 4096 + 1


def test_rules_count_like_plain_python(documents):
    rows = rules.apply_rules(documents(ROWS)).collect()
    want = []
    for i, t in ROWS:
        t = t or ""
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        again = {p for k in range(len(words) - 7) if seen[tuple(words[k: k + 8])] > 1 for p in range(k, k + 8)}
        want.append((str(i), len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                     len(again), len(words) < 20 or 100 * len(again) > 30 * len(words)))
    got = [(str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert sorted(got) == sorted(want)
    assert all(r.kept is False for r in rows if r.base_failed)


def test_rules_keep_prose_and_reject_symbols(documents):
    text = ("the cat sat by the door of the old house and it was a cold day in the north so that all of us were glad to be "
            "at home with a book on the table as the wind from the sea was on the roof and in the trees of the garden.")
    rows = rules.apply_rules(documents([(1, text), (2, re.sub(r"(\w)\b", r"\1$$#", text))])).collect()
    assert {r.doc_id: r.kept for r in rows} == {1: True, 2: False}


def test_near_duplicates_equal_brute_force(documents):
    rows = ROWS + [(100 + k, " ".join(w for j, w in enumerate(BASE.split()) if j % 37 != k)) for k in range(12)]
    sets = []
    for _, t in rows:
        w = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(w[k: k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    got = jaccard.near_duplicate_groups(documents(rows)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, len(s), least[g])) for (i, _), s, g in zip(rows, sets, group))
    assert jaccard.near_duplicate_groups(documents([])).count() == 0


def test_sets_of_exact_copies_are_not_compared(documents, monkeypatch):
    compared = []
    search = jaccard._links_in_groups
    monkeypatch.setattr(jaccard, "_links_in_groups", lambda sets, groups: compared.append(sets.count()) or search(sets, groups))
    rows = [(i, prose(200, 41 + i % 4)) for i in range(32)]
    got = jaccard.near_duplicate_groups(documents(rows).repartition(8, "doc_id")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i % 4) for i in range(32)}
    assert compared == [0]


def test_one_row_of_each_group_stays_whatever_its_id(documents, spark):
    other, third = prose(200, 31), prose(200, 32)
    rows = [(1, BASE), (5, other), (5, BASE + " more"), (7, third), (7, third + " more"), (7, third), (None, other), (None, BASE),
            (None, PASSAGE), (None, PASSAGE), (None, PASSAGE + " "), (9, prose(80, 33))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "").collect()
    assert {(r.doc_id, r.text) for r in kept if r.doc_id in (1, 5, 9)} == {(1, BASE), (5, other), (9, prose(80, 33))}
    assert sorted(str(r.doc_id) for r in kept) == ["1", "5", "7", "9", "None"]


def test_search_finds_links_among_many_near_copies():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.choice(120, draw.integers(80, 120), replace=False)) for _ in range(60)]
    links = jaccard.search_links(np.arange(60), np.concatenate(sets), np.array([len(s) for s in sets]))
    found, want = list(range(60)), list(range(60))
    for a, b in links:
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
        found = [found[a] if g == found[b] else g for g in found]
    for a in range(60):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])):
                want = [want[a] if g == want[b] else g for g in want]
    assert len(set(found)) == len(set(want)) and len(set(zip(found, want))) == len(set(want))


def test_repeated_passages_equal_brute_force(documents):
    words = [WORD.findall(t or "") for _, t in ROWS]
    seen = Counter(tuple(w[k: k + 35]) for w in words for k in range(len(w) - 34))
    want = []
    for (i, _), w in zip(ROWS, words):
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k: k + 35])] > 1 for p in range(k, k + 35)}
        want.append((str(i), len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    rows = repeats.remove_repeats(documents(ROWS)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in rows) == sorted(want)
    assert repeats.remove_repeats(documents([])).count() == 0


def test_line_quality_on_held_out_documents(documents, spark):
    rows = [(k, prose(60, k) + ".\n" + prose(20, 900 + k)) if k % 2 else (k, "\n".join(["$$$ " + prose(9, k).upper() + " |#"] * 5))
            for k in range(120)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] + [(80, None), (None, 1)], "doc_id bigint, quality int")
    scores = linequality.score_quality(documents(rows + [(500, None), (501, " ")]), labels).collect()
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == 122
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in scores if 80 <= r.doc_id < 120) == 40
    nothing = linequality.score_quality(documents(rows[:3]), labels.where("false")).collect()
    assert [r.score for r in nothing] == [0.5] * 3


def test_model_is_normalised():
    model = language_model.ClassModel(np.array([5.0, 3, 2, 1]))
    ids = np.array([0, 1, 2, 0, 1, 3, 0, 1])
    model.train(ids, np.array([5, 3]), np.random.default_rng(0))
    total = sum(np.exp(model.log_probabilities(np.array([0, 1, w]), np.array([3]))[2]) for w in range(4))
    assert abs(total - 1) < 1e-5


def test_members_of_a_class_are_told_apart_and_add_up_to_one():
    model = language_model.ClassModel(np.array([5.0, 5, 5, 5, 1]), group=np.array([0, 1, 2, 2, 2]))
    ids = np.tile([0, 2, 1, 3], 3000)
    model.train(ids, np.full(3000, 4), np.random.default_rng(0))
    chance = [[np.exp(model.log_probabilities(np.array([first, w]), np.array([2]))[1]) for w in range(5)] for first in (0, 1)]
    assert np.allclose(np.sum(chance, axis=1), 1, atol=1e-5)
    assert chance[0][2] > 3 * chance[0][3]


def test_model_learns_words_beyond_the_most_frequent(documents, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_CLASSES", 3)
    rows = [(k, "red uvx " * 40 if k % 2 else "sun wvx " * 40) for k in range(1, 41)]
    rows += [(100, "red uvx " * 9), (101, "red wvx " * 9)]
    out = {r.doc_id: r.score for r in language_model.score_texts(documents(rows), F.col("doc_id") >= 100).collect()}
    assert out[100] > out[101] + 1


def test_language_scores(documents):
    rows = [(k, " ".join(f"{a} {a}x" for a in prose(80, k).split())) for k in range(60)] + [(70, None), (71, "Unheard-of")]
    out = {r.doc_id: r for r in language_model.score_texts(documents(rows), F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(out[i].base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws), rel_tol=1e-9)
        assert out[i].score < 0
    assert sum(r.score for r in out.values() if r.held_out) > sum(r.base_score for r in out.values() if r.held_out)


@pytest.mark.xfail(reason="copies of the model are averaged once, which leaves differences of about 4 %")
def test_language_scores_hardly_depend_on_partitions(documents, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_ROW", 4)  # several copies of the model
    docs = documents([(k, " ".join(f"{a} {a}x" for a in prose(400, k).split())) for k in range(60)])
    one, other = ({r.doc_id: r.score for r in language_model.score_texts(docs.repartition(n, "doc_id"), F.col("doc_id") % 5 == 0).collect()}
                  for n in (4, 40))
    assert max(abs(one[k] - other[k]) / abs(one[k]) for k in one) < 0.03


def test_main_text_of_pages(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav>"
            "<div class='ad'>Buy now, a long enough line of advertising text for any reader.</div><article><h1>Head &amp; line</h1>"
            "<p><b>First\n  part.<br>More<p>Short.</p><script>var t='</p>';</script><aside>Aside text</aside></article>"
            "<div class=\"comments\"><p>I liked it very much indeed, thanks for sharing this with us.</p></div><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, "a < b")], "page_id bigint, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract_pages(pages).collect()}
    text = "Head & line\nFirst part. More\nShort."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and len(got) == 4


LONG = "A paragraph of the article that is long enough to be taken for content by its length alone, as it has many words."


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>", "<body><svg viewBox='0 0 1 1'/>",
    "<body><iframe src='a'>", "<body><select>", "<body><script src='a'/>", "<body><script>var a = 1;", "<body><svg><svg></svg>"])
def test_unclosed_elements_hide_no_text(start):
    assert extraction.main_text(f"{start}<article><p>{LONG}</p><svg><text>x</text></svg><p>{LONG}</p></article>") == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("start", [
    "<form action='/'>", "<div class='layout has-sidebar'>", "<div class='no-sidebar'>", "<div class='widget'>", "<nav><a href='/'>Menu</a>"])
def test_wrapped_articles_stay(start):
    page = (f"{start}<article><div class='article-header'><h1>Headline</h1></div><p>{LONG}</p><p>{LONG}</p><aside>Aside</aside>"
            f"<div class='comments'><article><p>{LONG} I agree.</p></article></div></article>")
    assert extraction.main_text(page) == f"Headline\n{LONG}\n{LONG}"


def test_long_text_in_a_form_stays_without_an_article():
    page = f"<form><div><label>Search</label></div><div><p>{LONG} {LONG}</p><p>{LONG} {LONG}</p></div></form>"
    assert extraction.main_text(page) == f"{LONG} {LONG}\n{LONG} {LONG}"


def test_cut_is_the_cheapest():
    draw = np.random.default_rng(8)
    for _ in range(40):
        scores = draw.normal(0, 2, 7).tolist()
        edges = [(a, b, float(draw.random())) for a in range(7) for b in range(a) if draw.random() < 0.5]

        def cost(kept):
            return (sum(max(s, 0) if not k else max(-s, 0) for s, k in zip(scores, kept))
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))
        best = min(cost([bool(m >> k & 1) for k in range(7)]) for m in range(128))
        assert math.isclose(cost(extraction.minimum_cut(scores, edges)), best, abs_tol=1e-6)
