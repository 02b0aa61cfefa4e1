"""Corpus operators on small made-up documents with odd rows, against plain computations."""

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import byte_bpe, exact_dedup, line_dedup, mixing, ngram_join

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen " * 3
DOCS = [
    (4, "same  text\nhere", "a"), (2, "same text here", "b"), (2, "same text here", "b"), (9, "Same text here", None),
    (5, None, "a"), (6, "", None), (7, " \n ", "b"), (None, "no id at all", "a"), (8, LONG + "x", "a"), (3, LONG + "y", "b"),
    (10, "😀 zażółć gęślą   jaźń " * 40, "c"),
]
SCHEMA = "doc_id bigint, text string, source string, size string, row string, digest string, key string, words string, run string"


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns clash with names that the operators use.
    return spark.createDataFrame([(*d, *"srdkwu") for d in DOCS], SCHEMA)


def test_exact_dedup(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    rows = index.add(docs).collect()
    assert len(rows) == len(DOCS)
    kept = [(r.doc_id, r.group_size) for r in rows if r.kept]
    assert sorted(kept, key=str) == sorted(
        [(2, 3), (9, 1), (5, 2), (7, 1), (None, 1), (8, 1), (3, 1), (10, 1)], key=str
    )
    assert {r.keep_id for r in rows if r.doc_id == 4} == {2}
    assert next(r for r in rows if r.doc_id == 9).text_sha256 == hashlib.sha256(b"Same text here").hexdigest()
    # A later batch finds the earlier texts, also through a newly opened index.
    later = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    batch = spark.createDataFrame([(1, "same text here"), (11, "new")], "doc_id bigint, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.add(batch).collect()} == {(1, 2, False), (11, 11, True)}
    assert later.add(batch.limit(0)).count() == 0
    fresh = exact_dedup.DigestIndex(spark, f"{tmp_path}/other", buckets=4)
    stayed = exact_dedup.distinct_documents(docs, fresh)
    assert stayed.columns == docs.columns and stayed.count() == 8


def test_batches_equal_one_pass(spark, docs, tmp_path):
    once = exact_dedup.DigestIndex(spark, f"{tmp_path}/once", buckets=4).add(docs)
    index = exact_dedup.DigestIndex(spark, f"{tmp_path}/batches", buckets=4)
    found = exact_dedup.add_in_batches(docs, index, 3)
    assert sorted(map(str, found.collect())) == sorted(map(str, once.collect()))
    assert exact_dedup.add_in_batches(docs.limit(0), index).count() == 0


def test_each_bucket_gets_one_file(spark, tmp_path):
    texts = spark.range(2_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    index = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index.add(texts)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "index").glob("*.parquet"))) == 4


@pytest.mark.parametrize("chunk", [7, 50, 65_536])
def test_bpe_round_trip(docs, chunk):
    ranks = byte_bpe.read_ranks()
    tokenizer = byte_bpe.encoding(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk, chunk // 2), ranks).collect()
    texts = sorted((d[0] or 0, d[1] or "") for d in DOCS)
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in rows) == texts
    ids = sorted((r.doc_id or 0, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows)
    assert ids == sorted((i, tokenizer.encode_ordinary(t)) for i, t in texts)


def test_near_duplicates(spark, docs, tmp_path):
    found = ngram_join.near_duplicate_components(docs, n=5, percent=80, work_dir=f"{tmp_path}/near").collect()
    assert len(found) == len(DOCS)
    by_id = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert by_id[8][1] == by_id[3][1] == 3 and by_id[4] == (1, 2) and by_id[9] == (1, 2)
    assert by_id[5] == (0, 5) and by_id[6] == (0, 6) and by_id[7] == (0, 7)
    assert ngram_join.near_duplicate_components(docs.limit(0), work_dir=f"{tmp_path}/none").count() == 0


def test_texts_with_missing_or_shared_ids_stay(spark, tmp_path):
    # Made-up rows: copies of document 3 without an id and under the id of another text.
    clean = [(None, "a text of its own without any id"), (7, "another text that nothing else is near to")]
    copies = [(None, LONG.upper() + "Y"), (None, LONG + "z"), (7, LONG + "x")]
    frame = spark.createDataFrame([(3, LONG + "y"), *clean, *copies, clean[1]], "doc_id bigint, text string")
    stayed = ngram_join.without_near_duplicates(frame, work_dir=f"{tmp_path}/ids").collect()
    assert sorted(map(tuple, stayed), key=str) == sorted([(3, LONG + "y"), *clean], key=str)


def test_near_duplicates_match_brute_force(spark, tmp_path):
    # Made-up near copies: a base text with some words changed, in a group without a centre.
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(60):
        words = list(base)
        for place in random.integers(0, 120, random.integers(0, 5)):
            words[place] = f"z{random.integers(0, 50)}"
        texts.append(" ".join(words[: random.integers(100, 121)]))
    grams = [frozenset(zip(w, w[1:], w[2:])) for w in (t.split() for t in texts)]
    label = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(grams[a] & grams[b]) >= 90 * len(grams[a] | grams[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = ngram_join.near_duplicate_components(frame, 3, 90, f"{tmp_path}/brute").collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_compared_documents_are_marked_by_the_tasks(spark, monkeypatch):
    nodes = spark.range(-700, 700, 7).select(F.col("id").alias("node"))
    cells = {r.cell for r in nodes.select(ngram_join._id_cells(F.col("node")).alias("cell")).collect()}
    # Only whole bitmaps come to the driver, however many documents there are.
    monkeypatch.delattr(type(nodes), "toPandas")
    marked = ngram_join._marked_ids(nodes.unionByName(nodes))
    assert set(np.flatnonzero(np.unpackbits(marked, bitorder="little"))) == cells


def test_growing_tables_are_not_sent_to_every_task(spark, docs, tmp_path):
    join = ngram_join.NgramJoin(docs.where("doc_id is not null"), 3, 90, f"{tmp_path}/plan")
    plan = join.hub_pairs()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_pairs_with_a_common_passage_are_made_few_times(spark, tmp_path):
    # Made-up near copies: 400 words, of which each text has changed two.
    texts = [[f"w{i}" for i in range(400)] for _ in range(12)]
    for number, words in enumerate(texts):
        words[number * 30] = words[number * 30 + 15] = f"z{number}"
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    join = ngram_join.NgramJoin(frame, 5, 80, f"{tmp_path}/passages")
    apart = spark.createDataFrame([], "node bigint, component bigint")
    pairs = [(r.a, r.b) for r in join.crossing_pairs(apart).collect()]
    assert set(pairs) == {(a, b) for b in range(12) for a in range(b)}
    assert len(pairs) <= 6 * len(set(pairs))


def test_mixing(docs, tmp_path):
    rows = mixing.mix_report(docs, f"{tmp_path}/mix").collect()
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", d[1] or "")) for d in DOCS)
    assert sorted(r["size"] for r in rows) == sizes
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(sizes)) <= 2
    again = mixing.mix_report(docs.repartition(3), f"{tmp_path}/again").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mix_report(docs.limit(0), f"{tmp_path}/none").count() == 0
    texts = mixing.mixed_texts(docs.dropDuplicates(["doc_id"]), f"{tmp_path}/texts")
    assert texts.columns == docs.columns


def test_mixed_texts_have_no_gaps(spark, tmp_path):
    # Made-up documents whose words are numbered, so that a gap shows.
    sources = [(i, " ".join(map(str, range(2000 + i))), "abc"[i % 3]) for i in range(12)]
    frame = spark.createDataFrame(sources, "doc_id bigint, text string, source string")
    rows = mixing.mixed_runs(frame, f"{tmp_path}/runs").collect()
    runs = [[int(w) for w in r.text.split()] for r in rows]
    assert all(run == list(range(run[0], run[0] + len(run))) for run in runs)
    assert abs(sum(map(len, runs)) - 1.5 * sum(2000 + i for i in range(12))) <= 3
    assert all(r.mix_shard == 0 and 0 < r.mix_position < 1 for r in rows)
    in_order = [r.text for r in sorted(rows, key=lambda r: (r.mix_shard, r.mix_position, r.doc_id))]
    assert [r.text for r in mixing.mixed_texts(frame, f"{tmp_path}/order").collect()] == in_order
    encoded = corpus_pipeline.tokens(spark, spark.createDataFrame(rows), "").collect()
    places = [(r.doc_id, r.mix_shard, r.mix_position) for r in rows]
    assert sorted((r.doc_id, r.mix_shard, r.mix_position) for r in encoded) == sorted(places)
    # The tokens themselves come out, with the documents' other columns.
    tokenizer = byte_bpe.encoding(byte_bpe.read_ranks())
    texts = {(r.doc_id, r.mix_shard, r.mix_position): (r.source, r.text) for r in rows}
    for r in encoded:
        ids = np.frombuffer(r.token_ids, dtype="<u4").tolist()
        assert len(ids) == r.n_tokens
        assert (r.source, tokenizer.decode(ids)) == texts[r.doc_id, r.mix_shard, r.mix_position]


def test_tokens_that_lose_text_stop_the_pipeline(spark, monkeypatch):
    frame = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    digests = byte_bpe.token_digests
    # Made-up damage: the tokens are those of another text.
    other = lambda docs, *args, **more: digests(docs.withColumn("text", F.lit("other words")), *args, **more)
    monkeypatch.setattr(byte_bpe, "token_digests", other)
    with pytest.raises(Exception, match="do not decode"):
        corpus_pipeline.tokens(spark, frame, "").collect()


def test_shares_stop_at_twice_the_size():
    targets = mixing.share_out(np.array([10.0, 100.0, 100.0]), np.array([3.0, 1.0, 2.0]), 315.0, 2.0)
    assert np.allclose(targets, [20, 98 + 1 / 3, 196 + 2 / 3])


def test_permutations_are_complete():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 9))) == index.tolist()


def test_repeated_passages_go(spark, tmp_path):
    # Made-up texts: the passage stands after different numbers of lines.
    passage = "\n".join(f"shared line {i}" for i in range(30))
    texts = [(2, f"own b\n{passage}\nend b"), (1, f"own a\nmore a\n{passage}"), (3, "clean\ntext"), (4, None), (None, passage)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(frame, work_dir=f"{tmp_path}/lines").collect()}
    assert rows[1].removed_lines == 0 and rows[1].text == texts[1][1]
    assert rows[3].text == "clean\ntext" and rows[4].text == ""
    assert rows[2].removed_lines == 30 and rows[2].text == "own b\nend b"
    assert rows[None].removed_lines == 30 and rows[None].text == ""
    assert line_dedup.remove_repeated_passages(frame.limit(0), work_dir=f"{tmp_path}/no").count() == 0


def test_short_passages_go_whole(spark, tmp_path):
    # Made-up texts: passages of 2 to 6 lines, each in two documents between lines of their own.
    texts, expected = [], {}
    for k in range(40):
        passage = "\n".join(f"passage {k} line {i}" for i in range(2 + k % 5))
        texts += [(k, f"top {k}\n{passage}\nend {k}"), (100 + k, f"a {k}\nb {k}\n{passage}\nc {k}")]
        expected |= {k: texts[-2][1], 100 + k: f"a {k}\nb {k}\nc {k}"}
    long_line = " ".join(f"word{i}" for i in range(51))
    others = {
        200: (f"x\n{long_line}\ny", f"x\n{long_line}\ny"), 201: (f"z\n{long_line}\nv", "z\nv"),
        202: ("one line", "one line"), 203: ("one line", ""), 204: ("u\none line\nw", "u\none line\nw"),
        205: ("r\nr\nr", "r\nr\nr"), 206: ("s\ns\ns\ns", "s\ns"),
        207: ("\n p\n\nq\n\n", "\n p\n\nq\n\n"), 208: ("m\n\n p\nq\n \nn\n", "m\n\nn\n"), 209: ("\n\n p\nq\n", ""),
        210: ("\n\n", "\n\n"), 211: ("\n\n", "\n\n"),
    }
    texts += [(i, text) for i, (text, _) in others.items()]
    expected |= {i: kept for i, (_, kept) in others.items()}
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    rows = line_dedup.remove_repeated_passages(frame, f"{tmp_path}/short").collect()
    assert {r.doc_id: r.text for r in rows} == expected
    assert {r.doc_id: r.removed_lines for r in rows if r.doc_id > 200} == {
        201: 1, 202: 0, 203: 1, 204: 0, 205: 0, 206: 2, 207: 0, 208: 3, 209: 5, 210: 0, 211: 0}


def test_no_passage_vanishes(spark, tmp_path):
    # Made-up texts of few lines, so that repeats overlap one another.
    random = np.random.default_rng(8)
    texts = {1: "x3\nB\nC\ny3", 2: "A\nB\nC", 3: "z\nA\nB\nw"}
    texts |= {10 + i: "\n".join(random.choice(list("ABCDEFGH"), random.integers(2, 9))) for i in range(60)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(frame, f"{tmp_path}/overlaps").collect()}
    assert kept[1] == texts[1] and kept[2] == "A\nB" and kept[3] == "z\nw"
    counts = [Counter(p for t in ts.values() for p in {*zip(t.split("\n"), t.split("\n")[1:])}) for ts in (texts, kept)]
    assert {pair for pair, n in counts[0].items() if n > 1} <= set(counts[1])
    assert sum(map(len, kept.values())) < sum(map(len, texts.values())) / 2


def test_odd_parts_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, size)) for size in (1, 7, 8, 60, 64, 700, 3000)] + [pool[:0]]
    pairs = [(a, b) for a in sets for b in sets]
    sides = [pd.Series([ngram_join.odd_parts(pair[side]) for pair in pairs]) for side in (0, 1)]
    for (a, b), least in zip(pairs, ngram_join.least_difference.func(*sides)):
        assert least <= len(np.setxor1d(a, b))
    assert ngram_join.least_difference.func(sides[0], sides[0]).sum() == 0
