"""Boosted trees: a learnable rule, held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from refinery.llm import quality_trees


def test_trees_learn_a_rule_that_no_single_statistic_shows():
    x = np.random.default_rng(1).random((3000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0.6)).astype(float)
    trees = quality_trees.grow(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.97
    assert len(trees.score(x[:0])) == 0


def test_held_out_accuracy(spark, tables_dir):
    labels = pd.read_parquet(os.path.join(tables_dir, "labels.parquet")).dropna(subset=["quality"])
    scored = quality_trees.score_documents(spark, tables_dir).toPandas().merge(labels, on="doc_id")
    unseen = scored[scored.held_out]
    assert len(unseen) > 30
    assert (unseen.predicted == unseen.quality).mean() >= 0.9


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 0.0), (1, "", 0.0), (None, "a b", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality_trees.with_quality(docs, quality_trees.train(docs, known)).collect()
        assert [r.score for r in rows] == [0.5] * 3
    assert quality_trees.with_quality(docs.limit(0), quality_trees.train(docs, labels)).collect() == []
