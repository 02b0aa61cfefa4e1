"""Corpus models, vector search, token files and archive audits on small made-up inputs."""

import numpy as np
import pytest

from ledgerloom.llm import byte_bpe, language_id, token_files, top_k, toxicity, warc_fixity
from ledgerloom.llm.tables import read_table


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-20, 20, (300, 10)).astype(float)
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0] * 10), (999, None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    got = top_k.top_k(frame.where("vec_id < 60"), frame, k=7, query_block=20, vector_block=64).collect()
    want = set()
    for q in range(60):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want |= {(q, k, int(i), int(scores[i])) for k, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == 420
    assert top_k.top_k(frame.limit(0), frame).count() == 0


def test_unusable_embeddings_are_null(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 0.0]), (3, [None, 1.0]), (4, None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [r.vector for r in top_k.whole_numbers(frame).orderBy("vec_id").collect()] == [[32.0, -1.0], None, None, None]


def test_chain_probabilities_match_enumeration():
    random = np.random.default_rng(2)
    scores, transition = random.normal(size=(1, 4, 3)), random.normal(size=(3, 3))
    total = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, s] for t, s in enumerate(path)) + sum(transition[a, b] for a, b in zip(path, path[1:])))
        for t, s in enumerate(path):
            total[t, s] += weight
    found, expected = language_id.chain_probabilities(scores, transition, np.ones((1, 4), dtype=bool))
    assert np.allclose(found[0], total / total.sum(axis=1, keepdims=True)) and np.isclose(expected.sum(), 3)


def test_language_of_unseen_documents(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    found = language_id.identify_documents(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.98


def test_language_of_odd_texts(spark):
    model = language_id.fit(["the cat and the dog sat"] * 9 + ["le chat et le chien sont"] * 9, ["en"] * 9 + ["fr"] * 9)
    texts = [("the dog",), (None,), ("",), ("12 % !",), ("le chien " * 70_000,)]
    rows = language_id.identify(spark.createDataFrame(texts, "text string"), model).collect()
    assert [r.lang_pred for r in rows] == ["en", "und", "und", "und", "fr"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[1].score == 0


def test_ids_stay_exact_and_no_language_is_no_error(spark):
    ids = [(1 << 60) + 1, None, 7]
    docs = spark.createDataFrame([(i, "some words", None) for i in ids], "doc_id bigint, text string, lang string")
    rows = language_id.identify_documents(docs).collect()
    assert {r.doc_id for r in rows} == set(ids) and {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    labels = spark.createDataFrame([(7, 1), (8, None)], "doc_id bigint, toxic int")
    assert {r.doc_id for r in toxicity.score_documents(docs, labels).collect()} == set(ids)
    assert {r.doc_id for r in byte_bpe.token_digests(docs, byte_bpe.read_ranks()).collect()} == set(ids)
    assert language_id.identify_documents(docs.limit(0)).count() == 0
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0


def test_rare_languages_are_learned(spark):
    texts = [(i, "the cat and the dog sat here", "en") for i in range(3000)] + [(5000 + i, f"kissa ja koira istuvat {i}", "fi") for i in range(6)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    assert language_id.fit_on(docs).languages == ["en", "fi"]


def test_stems_know_unseen_forms(spark):
    # Made-up insults: the labelled texts have other endings than the text that is scored.
    texts = [(i, f"plain words number{i} " + (f"blorgh{chr(97 + i % 20)} x" if i % 4 == 0 else "x")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, "blorghzzz plain")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, labels).collect()}
    assert found[1000] == 1 and found[1] == 0


def test_toxicity_of_unseen_documents(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    rows = toxicity.score_documents(docs, labels).join(labels, "doc_id").where("toxic is not null").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert np.mean([r.predicted for r in toxic]) > 0.7
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.01


def test_toxicity_of_odd_texts():
    model = toxicity.ToxicityModel(-2.0, {"#wits": 5.0})
    assert model.score("You IDIOT!") > 0.9 and model.score(None) == model.score("") < 0.5


def test_repeated_voters_count_once():
    # Voters 0 and 1 always agree; alone they must not outweigh two voters that differ.
    votes = {(0b000, None): 900, (0b011, None): 40, (0b100, None): 40, (0b111, None): 20, (0b111, 1): 20, (0b000, 0): 100}
    found = toxicity.fit_label_model(votes, 3)
    assert found[0b111, None] > found[0b011, None] and found[0b000, None] < 0.1


@pytest.mark.parametrize("size", [1, 3, 100])
def test_documents_in_token_files(spark, size):
    stream = [5, 6, 0, 0, 7, 8, 9, 10, 0, 11]  # 0 separates
    data = np.array(stream, "<u2").tobytes()
    blocks = [("f", k, data[2 * size * k : 2 * size * (k + 1)]) for k in range(-(-len(stream) // size))]
    frame = spark.createDataFrame([*blocks, ("empty", 0, b""), ("null", 0, None)], "file string, block int, tokens binary")
    rows = token_files.document_spans(frame, 0).orderBy("document").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 4, True), (3, 9, 1, False)]


def test_token_files_are_read_in_blocks(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(np.arange(1, 8, dtype="<u2").tobytes())
    rows = token_files.read_token_files(spark, str(tmp_path), 2, 3).orderBy("block").collect()
    assert [np.frombuffer(r.tokens, "<u2").tolist() for r in rows] == [[1, 2, 3], [4, 5, 6], [7]]


def test_damage_is_located(spark, tmp_path):
    records = [(f"f{i % 3}", 40 * i, f"record {i}") for i in range(300)]
    # Made-up damage: one record changed, one lost and one added.
    copy = [r for r in records if r[1] != 400] + [("f9", 0, "extra")]
    copy[7] = (*copy[7][:2], "rotten")
    frames = [spark.createDataFrame(rows, "file string, offset bigint, record string") for rows in (records, copy)]
    found = warc_fixity.audit_replicas(*frames, f"{tmp_path}/a", range_bytes=200, fanout=3)
    assert {(r.file, r.offset, r.problem) for r in found.collect()} == {
        ("f1", 280, "changed"), ("f1", 400, "missing"), ("f9", 0, "added")
    }
    assert warc_fixity.audit_replicas(frames[0], frames[0], f"{tmp_path}/b").count() == 0
