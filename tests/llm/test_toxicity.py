"""Toxicity scores on invented labelled texts and on the labelled tables."""

import random

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.toxicity import compressed_sizes, fit_toxicity, score_toxicity, words
from cohortlab.sources.tables import read_table

# Words and texts below are made up for the test.
SYLLABLES = ["ba", "ko", "li", "mu", "ren", "sta", "vo", "ti", "gor", "ne", "pla", "shu"]
BAD = ["zwurk", "glabbet", "frixnob"]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(4)
    common = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(800)]

    def text(toxic):
        words = draw.choices(common, k=draw.randint(20, 200))
        for _ in range(draw.randint(2, 6) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(BAD))
        return " ".join(words).capitalize() + "."

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0), "x") for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_new_texts_with_toxic_words_are_told_from_others(spark, labelled):
    found = score_toxicity(labelled, fit_toxicity(labelled, labelled.filter("doc_id % 5 != 0")), ["doc_id", "toxic"])
    found = found.filter("doc_id % 5 = 0").toPandas()
    assert ((found["score"] >= 0.5) == (found["toxic"] == 1)).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_odd_texts(spark, labelled):
    model = fit_toxicity(labelled, labelled)
    clean = "ba ko li " * 100_000
    odd = [(1, None), (2, ""), (3, " \n"), (4, clean), (5, clean + " zwurk glabbet ba frixnob zwurk " * 5), (None, "字" * 5000), (7, ""), (7, "")]
    rows = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(rows) == 8 and score[1] == score[2] == score[3] == score[7] < 0.5
    assert score[5] > score[4]
    assert {r.windows for r in rows if r.doc_id in (1, 2, 3)} == {0}


def test_without_both_labels_there_is_no_model(spark, labelled):
    assert fit_toxicity(labelled, labelled.filter("toxic = 0")) is None
    assert fit_toxicity(labelled, labelled.limit(0)) is None
    assert {r.score for r in score_toxicity(labelled.limit(5), None).collect()} == {0.0}


def test_sizes_are_those_of_single_compressions():
    import zstandard

    windows = [f" {w} ".encode() for w in words("Some words, some more words and a_b 12!")]
    dictionary = b"some words and more of them " * 20
    made = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            3, source_size=64, dict_size=len(dictionary), write_content_size=False, write_dict_id=False, write_checksum=False
        ),
    )
    assert compressed_sizes(windows, dictionary).tolist() == [len(made.compress(w)) for w in windows]


def test_held_out_documents(spark, small):
    found = queries.document_toxicity(spark, small.replace("sf0.01", "sf0.1")).join(read_table(spark, small.replace("sf0.01", "sf0.1"), "labels"), "doc_id")
    found = found.filter("held_out and toxic is not null").toPandas()
    right = [np.mean(found["predicted"][found["toxic"] == v] == v) for v in (0, 1)]
    assert min(right) > 0.75
