"""Spelling groups, the filter audit and quality scores, against plain computations on small made-up texts."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from ledgerloom.llm import filter_audit, quality, spelling
from ledgerloom.llm.tables import read_table


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cut = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a in cut if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def plain_groups(words: list[str]) -> set:
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def test_spelling_groups_match_plain_comparison(spark, tmp_path):
    # Made-up words of few letters, so that many are close and bigrams repeat within them.
    random, words = np.random.default_rng(4), []
    for k in range(500):
        base = "".join(random.choice(list("abéß"), random.integers(7, 10)))
        words += [base] * int(random.choice([2, 3, 30]))
        place = int(random.integers(0, len(base) + 1))
        words += [base[:place] + random.choice(["", "a", "é"]) + base[place + int(random.integers(0, 2)) :]] * 2
    # A chain of ever more frequent forms, and words that are left out.
    words += ["chaining"] * 2 + ["chainings"] * 20 + ["chaininges"] * 200 + ["chainingest"] * 3 + ["single1"] + [None, "short"] * 2
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    rows = spelling.spelling_groups(frame, work_dir=f"{tmp_path}/words").collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain_groups(words)
    assert next(r.root for r in rows if r.word == "chaining") == "chaininges"
    assert spelling.spelling_groups(frame.limit(0), work_dir=f"{tmp_path}/none").count() == 0


def test_words_of_texts(spark):
    texts = [(1, "Straßenbahn STRASSEN x-ray Überfluß2 ÉCOLIERS"), (2, None), (None, "")]
    rows = spelling.word_runs(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert [r.word for r in rows] == ["straßenbahn", "strassen", "Überfluß", "Écoliers"]


def plain_audit(docs: list[tuple], labels: dict) -> set:
    masks = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any((other or "") == text and i is not None and (doc_id is None or i < doc_id) for i, other, _ in docs)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": smaller,
        }
        masks.append((lang or "", {f for f, failed in fails.items() if failed}, labels.get(doc_id, (None, None))))
    removed, rows = Counter(), []
    for part in {m[0] for m in masks}:
        for order in permutations("ABCDE"):
            left = [m for m in masks if m[0] == part]
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                failing = [m for m in masks if m[0] == part and f in m[1]]
                left = [m for m in left if f not in m[1]]
                removed[part, f] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone),
                             sum(m[1] == {f} for m in failing), sum(m[2][0] == 1 for m in gone), sum(m[2][1] == 1 for m in gone), f))
    return {(*r[:-1], removed[r[0], r[-1]]) for r in rows}


@pytest.mark.parametrize("chars", [50, 32_000_000])
def test_filter_audit_matches_plain_count(spark, tmp_path, chars):
    random, docs = np.random.default_rng(6), []
    pieces = ["one two", "One two", "a$b", "über alles", " ".join(f"w{i}" for i in range(250)), "x " * 300, "", "　", "😀"]
    for i in range(300):
        text = " ".join(random.choice(pieces, random.integers(1, 3)))
        docs.append((int(random.permutation(900)[0]) + 1000 * i % 7, text, str(random.choice(["de", "en"]))))
    docs += [(None, "one two", None), (None, None, ""), (5, None, "en"), (1 << 60, "one two", "en"), ((1 << 60) + 1, "one two", "en")]
    labels = {docs[k][0]: (k % 2, k % 3 % 2) for k in range(0, 250, 3)}
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").repartition(5)
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    rows = filter_audit.audit_filters(frame, known, f"{tmp_path}/audit", chars).collect()
    want = plain_audit(docs, labels)
    assert len(rows) == 3 * 600 and {tuple(r) for r in rows} == want
    assert filter_audit.audit_filters(frame.limit(0), known, f"{tmp_path}/none").count() == 0


def test_trie_keeps_the_smallest_id():
    trie, texts = filter_audit.TextTrie(), ["", "a", "ab", "abc", "abd", "b", "abcdef", "ab"]
    terminals = [trie.insert(t, 10 - i) for i, t in enumerate(texts)]
    assert terminals[2] is terminals[7] and [t[0] for t in terminals] == [10, 9, 3, 7, 6, 5, 4, 3]


def test_quality_of_unseen_documents(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    rows = quality.score_documents(docs, labels).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_of_odd_inputs(spark):
    # Made-up texts: good ones are sentences, bad ones are symbols.
    texts = [(i, "a fine sentence about things" if i % 2 else "## %% ||| ##") for i in range(60)]
    texts += [(None, "a fine sentence"), ((1 << 60) + 1, "|| ## " * 300_000), (100, None), (101, ""), (101, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    assert len(found) == 64 and found[None].predicted == 1 and found[(1 << 60) + 1].predicted == 0
    assert 0 <= found[100].score == found[101].score <= 1
    assert quality.score_documents(docs.limit(0), labels).count() == 0
    assert quality.score_documents(docs, labels.limit(0)).count() == len(texts)
