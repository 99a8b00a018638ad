"""The field over lines against sums over all labellings, and held-out accuracy."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.line_quality import forward_backward, judge_quality, learn_quality, quality_of_documents


@pytest.mark.parametrize("counts", [[1], [3, 0, 1, 5], [0, 0], [2, 6]])
def test_marginals_are_sums_over_all_labellings(counts):
    rng = np.random.default_rng(1)
    scores, moves, bounds = rng.normal(size=sum(counts)) * 3, rng.normal(size=(2, 2)), np.concatenate(([0], np.cumsum(counts)))
    got = forward_backward(scores, moves, bounds)
    for begin, end in zip(bounds, bounds[1:]):
        paths = list(product((0, 1), repeat=end - begin))
        weights = np.array([np.exp(sum(scores[begin + t] * y for t, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weights /= weights.sum()
        for t in range(end - begin):
            assert got.labels[1, begin + t] == pytest.approx(sum(w for p, w in zip(paths, weights) if p[t] == 1))
            pair = [[sum(w for p, w in zip(paths, weights) if t and p[t - 1 : t + 1] == (i, j)) for j in (0, 1)] for i in (0, 1)]
            assert got.pairs[:, :, begin + t] == pytest.approx(np.array(pair))


def test_long_chains_do_not_underflow():
    scores = np.tile([8.0, -8.0, 3.0], 20_000)
    got = forward_backward(scores, np.array([[2.0, -2.0], [-2.0, 2.0]]), np.array([0, len(scores)]))
    assert np.isfinite(got.labels).all() and np.isfinite(got.pairs).all()


def test_bad_lines_inside_good_texts(spark):
    # Invented texts: bad ones hold lines of marks, good ones only prose.
    prose, junk = "The river runs past the old mill and the mill turns.", "@@## %% ## @@ && ## %%"
    pick = random.Random(2)
    rows = [(i, "\n".join(pick.choice([junk, junk, prose] if i % 2 else [prose, "Then it ends."]) for _ in range(pick.randrange(1, 9)))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "\n \n"), (5, f"{prose}\r\n{junk}\n{prose}"), (5, prose), (5, prose)], "doc_id long, text string")
    got = judge_quality(odd.withColumns({"lines": F.lit("x"), "lang": F.lit("en")}).coalesce(1), learn_quality(documents, labels)).collect()
    assert [r.lang for r in got] == ["en"] * 6
    assert [r.quality for r in got[:2]] == [0.5, 0.5] and 0 <= got[2].quality <= 1
    assert [p > 0.5 for p in got[3].lines] == [True, False, True]
    assert got[4].quality == got[5].quality > got[3].quality


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = learn_quality(documents, spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int"))
    assert [r.quality for r in judge_quality(documents, model).collect()] == [0.5, 0.5]


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = quality_of_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.9
