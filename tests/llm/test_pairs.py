"""Operators that compare rows with each other, against comparing all of them, and the whole pipeline."""

import random

import numpy as np
import pytest

import corpus_pipeline
from cohortlab.llm import hashing_index, near_duplicates, topk

VECTORS = "vec_id long, embedding array<float>, score string, rank string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors in a few clusters, with ties and rows that can't be compared."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(900, 16)) + 2 * draw.normal(size=(6, 16))[draw.integers(0, 6, 900)]
    x[30:40] = x[30]
    rows = [(i, v.tolist(), "x", "x") for i, v in enumerate(x.astype(np.float32))]
    odd = [(1001, None), (1002, []), (1003, [None] + [1.0] * 15), (1004, [float("nan")] * 16), (1005, [float("inf")] * 16), (None, [1.0] * 16), (1006, [1.0])]
    return x.astype(np.float32).astype(float), spark.createDataFrame(rows + [(i, v, "x", "x") for i, v in odd], VECTORS)


def brute(x, queries, k):
    scores = x[queries] @ x.T
    for i, q in enumerate(queries):
        others = np.delete(np.arange(len(x)), q)
        order = np.lexsort((others, -scores[i][others]))[:k]
        yield q, others[order], scores[i][others][order]


def test_top_k_is_exact(vectors):
    x, table = vectors
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table, "vec_id % 20 = 0", 15).collect()}
    expected = {(q, i + 1): (v, int(s)) for q, ids, scores in brute(np.floor(64 * x), np.arange(0, 900, 20), 15) for i, (v, s) in enumerate(zip(ids, scores))}
    assert found == expected


def test_nearest_finds_most_neighbours(vectors):
    x, table = vectors
    rows = hashing_index.nearest(table, "vec_id % 20 = 0", 10).collect()
    found = {(r.query_id, r.vec_id): r.score for r in rows}
    expected = {(q, v): s for q, ids, scores in brute(x, np.arange(0, 900, 20), 10) for v, s in zip(ids, scores)}
    assert len(rows) == len(expected) and len(found.keys() & expected.keys()) / len(expected) > 0.9
    assert all(s == pytest.approx(x[q] @ x[v]) for (q, v), s in found.items())


def test_few_or_no_vectors(spark, vectors):
    _, table = vectors
    for search in (topk.top_k, hashing_index.nearest):
        assert search(table.limit(0), "vec_id % 20 = 0", 5).count() == 0
        assert search(table.filter("vec_id < 3"), "vec_id % 20 = 0", 5).count() == 2


def test_substring_index_finds_every_code_within_a_radius():
    codes = np.random.default_rng(2).integers(0, 256, (500, 5)).astype(np.uint8)
    index = hashing_index.SubstringIndex(codes)
    for radius in range(0, 41):
        apart = np.bitwise_count(codes ^ codes[7]).sum(1)
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("align", [near_duplicates.edits_within, near_duplicates.few_edits])
def test_banded_alignment(align):
    draw = random.Random(1)
    for _ in range(3000):
        a = [draw.choice("abc") for _ in range(draw.randrange(14))]
        b = [x for x in a if draw.random() < 0.8] if draw.random() < 0.5 else [draw.choice("abc") for _ in range(draw.randrange(14))]
        band, edits = draw.randrange(8), plain_edits(a, b)
        assert align(a, b, band) == (edits if edits <= band else None)


def test_near_duplicate_classes(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    originals = [[draw.choice(words) for _ in range(draw.choice((60, 200, 900)))] for _ in range(60)]
    shared = [draw.choice(words) for _ in range(55)]
    rows, owner = [], []
    for o, text in enumerate(originals):
        text = text + shared if o % 3 == 0 else text
        for copy in range(1 + o % 5):
            edited = [w if draw.random() > 0.015 or not copy else draw.choice(words) for w in text]
            rows.append((len(rows), " ".join(edited)))
            owner.append(o)
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "one"), (n + 4, "one"), (n + 5, rows[0][1]), (n + 5, rows[0][1]), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, words string, copy int")
    found = near_duplicates.near_duplicate_classes(table).collect()
    assert len(found) == len(rows)
    classes = {r.doc_id: r.class_id for r in found}
    assert [classes[i] for i in range(n)] == [owner.index(o) for o in owner]
    assert [classes[n + i] for i in range(6)] == [n, n + 1, n + 2, n + 3, n + 3, 0] and classes[None] == 0
    assert near_duplicates.near_duplicate_classes(table.limit(0)).count() == 0


def test_near_copies_among_many_texts_of_one_template(spark):
    template = [f"t{i}" for i in range(234)]
    texts = []
    for i in range(40):
        own = [f"o{i}x{j}" for j in range(66)]
        texts.append(template + own)
        if i < 15:
            texts.append(template + [w if j % 4 == 0 else f"e{i}x{j}" for j, w in enumerate(own)])
    docs = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert all(found[2 * i + 1] == found[2 * i] for i in range(15))
    assert len(set(found.values())) == 40


def test_near_copies_on_a_template_that_have_no_rare_word(spark, monkeypatch):
    draw = random.Random(6)
    template, common = [f"t{i}" for i in range(200)], [f"c{i}" for i in range(400)]
    texts = []
    for _ in range(50):
        own = draw.sample(common, 100)
        texts += [template + own, template + [w if j % 4 else draw.choice(common) for j, w in enumerate(own)]]
    docs = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    monkeypatch.setattr(near_duplicates, "ALIGNED_TEXTS", 20)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[n] for n in range(100)] == [n - n % 2 for n in range(100)]


def test_only_links_between_classes_leave_a_group(spark):
    texts = [" ".join("new" if j == i else f"w{j}" for j in range(60)) for i in range(60)] + [" ".join(f"other{j}" for j in range(60))]
    profiles = near_duplicates.profiles(texts)
    listed = [(n, str(n), n, text, 60, [7], profiles[n].tobytes()) for n, text in enumerate(texts)]
    table = spark.createDataFrame(listed, "id long, copy string, first_id long, text string, words long, sketches array<long>, profile binary")
    rows = table.select(table.first_id.alias("doc_id"), "copy", "text")
    shared = table.selectExpr("id", "words", "explode(sketches) AS sketch")
    classes = spark.createDataFrame([], "id long, component long")
    links = near_duplicates.links_across_classes(rows, table.drop("text"), shared, classes, 0.8).collect()
    assert len(links) == 59 and {n for link in links for n in link} == set(range(60))


def test_profiles_never_rule_out_similar_texts():
    draw = random.Random(8)
    texts = []
    for _ in range(40):
        text = [draw.choice("abcdefghijklmnop") * draw.randrange(1, 4) for _ in range(draw.randrange(5, 60))]
        texts += [" ".join(text), " ".join(w if draw.random() > 0.15 else "new" for w in text), " ".join(w for w in text if draw.random() > 0.15) or "a"]
    profiles, words = near_duplicates.profiles(texts), np.array([len(t.split()) for t in texts])
    for i, text in enumerate(texts):
        kept = near_duplicates.may_be_similar(profiles, profiles[[i] * len(texts)], np.maximum(words, words[i]), 0.8)
        assert all(k or not near_duplicates.similar(text, other) for k, other in zip(kept, texts))


def test_texts_without_ascii_spaces(spark):
    draw = random.Random(3)
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(600))
    french = ["mot" + "".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = [chinese, chinese[:300] + "字" + chinese[301:], "\u00a0".join(french), "\u00a0".join(["autre", *french[1:]]), " ".join(french), chinese[::-1]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(6)] == [0, 0, 2, 2, 2, 5]


def test_most_pairs_near_the_limit_share_a_sketch():
    draw = random.Random(9)
    for similarity, least in ((0.9, 0.97), (0.85, 0.87), (0.8, 0.6)):
        texts = []
        for n in range(300):
            text = [f"{n}w{j}" for j in range(300)]
            changed = set(draw.sample(range(300), round(300 * (1 - similarity))))
            texts += [" ".join(text), " ".join(f"new{j}" if j in changed else w for j, w in enumerate(text))]
        found, _ = near_duplicates.sketches(texts, near_duplicates.SHINGLE_WORDS, near_duplicates.SKETCHES, near_duplicates.KMERS_PER_SKETCH)
        assert (found[::2] == found[1::2]).any(1).mean() > least


def test_pipeline_stages_take_effect(spark, tmp_path):
    draw = random.Random(2)
    words = ["the", "of", "and", *("".join(draw.choice("aeioustrn") for _ in range(6)) for _ in range(400))]
    texts = [" ".join(draw.choice(words) for _ in range(80)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), "x") for i, t in enumerate(texts)]
    key = "password=correcthorse9"  # made up for this test
    rows += [(40, texts[0], None, None, 1, "x"), (None, texts[1] + " " + key, None, None, 1, "x"), (42, None, "en", "s1", None, "x"), (43, "12 34", "en", "s1", 5, "x")]
    rows += [rows[5]] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        kept = spark.read.parquet(str(tmp_path / str(i)))
        counts.append(kept.count())
        if i < 4:
            assert kept.columns == list(corpus_pipeline.COLUMNS)
        if i == 2:
            assert not kept.filter("text like '%correcthorse9%'").count()
    assert counts[:3] == [45, 40, 40] and counts[3] == counts[4] > 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == counts[4]
