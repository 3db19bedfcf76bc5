"""Text quality with lopsided labels, and licence notices that differ in one word. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sluice.llm.licenses import NOTICES, with_licenses
from sluice.llm.quality import fit_quality, quality_score


def scores(spark, labelled, texts):
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(labelled)], "doc_id long, text string, quality int")
    model = fit_quality(rows.drop("quality"), rows.drop("text"))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r.text: r.score for r in docs.select("text", quality_score(model, F.col("text"), docs).alias("score")).collect()}


def made_up(words, n, seed):
    chance = random.Random(seed)
    return [" ".join(chance.choice(words) for _ in range(40)) for _ in range(n)]


def test_a_class_of_one_repeated_text_is_learned(spark):
    good = made_up(["river", "stone", "garden", "paper"], 300, 1)
    spam = "click here click here"
    found = scores(spark, [(t, 1) for t in good] + [(spam, 0)] * 10_000, [spam, *good[:5]])
    assert found[spam] < 0.5 and all(found[t] > 0.5 for t in good[:5])


def test_texts_that_differ_in_vocabulary_alone_are_told_apart(spark):
    # Words of equal length, so that all texts have the same kinds of characters.
    good, bad = ["river", "stone", "cloud", "bread"], ["casno", "poker", "loans", "pills"]
    labelled = [(t, 1) for t in made_up(good, 200, 1)] + [(t, 0) for t in made_up(bad, 200, 2)]
    found = scores(spark, labelled, made_up(good, 20, 3) + made_up(bad, 20, 4))
    assert [s > 0.5 for s in found.values()].count(True) == 20
    assert all((s > 0.5) == (t.split()[0] in good) for t, s in found.items())


def test_no_notice_matches_another_licence(spark):
    rows = [(name, f"some words before it. {notice}. And some words after it.") for name, notices in NOTICES.items() for notice in notices]
    docs = spark.createDataFrame([*rows, ("", None), ("", "")], "own string, text string")
    for r in with_licenses(docs).collect():
        assert [m.license for m in r.licenses] == ([r.own] if r.own else []), r.text
    assert with_licenses(docs.limit(0)).count() == 0
