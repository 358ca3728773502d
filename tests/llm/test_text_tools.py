"""Sentence pieces, spelling variants and whitening against the library, brute force and numpy, on made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from hirescope.llm import jobs, sentence_pieces, spelling, whitening


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def made_up_texts() -> list[str]:
    draw = random.Random(5)
    odd = ["", " ", "a", "  a  b\tc\n é ﬁ ① \x00x ▁ ", "😀 <s> </s> <0x0A>", "a" * 1000, " " * 900 + "x", "梦想 成真"]
    letters = ["".join(draw.choice("abcdehinorst \n") for _ in range(draw.randint(1, 300))) for _ in range(300)]
    unbroken = ["".join(draw.choice("abcdehinorst") for _ in range(draw.randint(200, 400))) for _ in range(40)]
    foreign = ["".join(chr(draw.choice([32, 97, 0xe9, 0x4e00 + draw.randint(0, 2000), draw.randint(1, 0xd7ff)]))
                       for _ in range(40)) for _ in range(200)]
    spaces = [" " * draw.randint(0, 60) + "x" * draw.randint(0, 30) + " " * draw.randint(0, 30) for _ in range(200)]
    return odd + letters + unbroken + foreign + spaces


def test_ids_and_texts_equal_the_library(library):
    model, texts = sentence_pieces.PieceModel(jobs.piece_model()), made_up_texts()
    ids = library.encode(texts)
    assert [found.tolist() for found in model.encode(texts)] == ids
    draw = random.Random(7)
    ids += [[draw.randrange(260 if draw.random() < 0.5 else 32000) for _ in range(draw.randrange(9))] for _ in range(3000)]
    assert [model.decode(np.array(i, np.int64)) for i in ids] == library.decode(ids)


def test_very_long_words_take_linear_time(library):
    texts = [" " * 400_000, "x" * 300_000 + " y"]
    assert [found.tolist() for found in sentence_pieces.PieceModel(jobs.piece_model()).encode(texts)] == library.encode(texts)


def test_piece_report_of_odd_rows(spark, library):
    rows = [(1, "one two"), (1, "one two"), (2, None), (None, "é"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_ids", F.lit(0))
    found = {r.doc_id: r for r in sentence_pieces.piece_report(docs, jobs.piece_model()).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert list(found[doc_id]) == [doc_id, len(ids), *digests]
    assert sentence_pieces.piece_report(docs, jobs.piece_model()).count() == len(rows)
    ids = sentence_pieces.encode(F.col("text"), jobs.piece_model())
    back = docs.select("text", sentence_pieces.decode(ids, jobs.piece_model()).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)
    assert sentence_pieces.piece_report(docs.limit(0), jobs.piece_model()).count() == 0


def close(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_equal_brute_force(spark):
    draw = random.Random(3)
    uses = {}
    while len(uses) < 400:
        word = "".join(draw.choice("abbé") for _ in range(draw.randint(4, 7)))
        uses[word] = draw.choice([1, 3, 3, 6, 7, 12, 30, 100])
    texts = [(" ".join([w] * n),) for w, n in uses.items()] + [(None,), ("",), ("ABBA1abba-aBbA",)]
    uses["abba"] = uses.get("abba", 0) + 3
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(texts, "text string"), shortest=4).collect()}
    words = {w: n for w, n in uses.items() if n >= 3}
    assert set(found) == set(words)
    near = {w: [x for x in words if close(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert tuple(row) == (word, form[word], root, words[word], len(near[word]), words.get(form[word]))
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_whitening_equals_eigenvectors(spark):
    random_ = np.random.default_rng(1)
    x = random_.normal(0, 1, (500, 6)) @ random_.normal(0, 1, (6, 6))
    # A dimension that depends on others, and one that hardly varies.
    x = np.column_stack([x, x[:, 0] + x[:, 1], random_.normal(0, 1e-3, 500)])
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8), (-5, []), (-6, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    found = whitening.whitening_report(table, 3).toPandas().sort_values(["vec_id", "component"], kind="stable")
    whole = np.floor(1024 * np.vstack([x[:1], x])).astype(np.int64) + 100_000
    centred = whole - whole.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    expected = (centred @ axes / np.sqrt(np.abs(variances)))[:, :-4:-1]
    white = found.whitened.to_numpy()[[0, 2, 4, *range(6, len(found))]].reshape(-1, 3)
    assert len(found) == 3 * len(whole) and np.allclose(np.abs(white), np.abs(expected[1:]), atol=1e-6)
    assert np.allclose(found.explained[found.vec_id == 5], variances[:-4:-1] / variances.sum())
    assert found.identity_error.max() < 1e-8
    deviation = ((len(whole) * whole - whole.sum(0)) ** 2).sum(1)
    assert found[found.component == 1].deviation.tolist() == deviation.tolist()


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitening_report(table).count() == 0
    assert whitening.whitening_report(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 3.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whitening_report(line).collect()} == {1}
