"""Toxicity scores, by their accuracy on texts that the classifier has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from pitwall.llm import toxicity
from tests.llm.conftest import invented_text

INSULTS = ["blorkhead", "snivelface", "grumpwit"]  # invented insults


def invented_corpus():
    draw = random.Random(8)
    rows, toxic = [], {}
    for i in range(900):
        words = invented_text(i, draw.randint(5, 80)).split()
        toxic[i] = int(i % 6 == 0)
        for _ in range(2 * toxic[i]):
            words.insert(draw.randint(0, len(words)), draw.choice(INSULTS) + draw.choice(["", "!", ","]))
        rows.append((i, " ".join(words)))
    return rows, toxic


def test_held_out_accuracy(spark, make_docs):
    rows, toxic = invented_corpus()
    labels = spark.createDataFrame([(i, t, "x") for i, t in toxic.items() if i < 600] + [(0, 1, "x"), (5, None, None)], "doc_id long, toxic int, text string")
    docs = make_docs(rows).withColumns({name: F.lit("x") for name in ("positive", "word", "toxic", "score")})
    got = toxicity.score(docs, toxicity.learn(docs, labels)).filter("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == bool(toxic[r.doc_id]) for r in got) / len(got) > 0.97


def test_odd_rows_and_no_positive_labels(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.learn(docs, labels)).collect()
    assert len(got) == len(odd_rows) and all(0 <= r.score < 0.5 for r in got)
    assert toxicity.score(make_docs([]), toxicity.learn(make_docs([]), labels.limit(0))).count() == 0


def test_few_labels_leave_clean_texts_alone(spark, make_docs):
    """Chance differences between few texts get no weight, however many words there are."""
    rows, toxic = invented_corpus()
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(150)], "doc_id long, toxic int")
    classifier = toxicity.learn(make_docs(rows), labels)
    got = toxicity.score(make_docs(rows), classifier).filter("doc_id >= 150").collect()
    clean = [r.score for r in got if not toxic[r.doc_id]]
    assert sum(x >= 0.5 for x in clean) / len(clean) < 0.01
    assert 0 < len(classifier.words) < 20


def test_every_telling_word_counts(spark, make_docs):
    """No fixed number of words is weighed: each of 300 invented insults is found in texts that hold no other."""
    draw, stock = random.Random(6), invented_text(0, 600).split()
    insults = [f"{a}{b}{c}wit" for a in ("gru", "blo", "sni", "fra", "dro") for b in "bcdfgh" for c in "aeioukmprt"]
    toxic = {i: int(i % 7 == 0) for i in range(7 * 14 * len(insults))}
    rows = [(i, " ".join(draw.choices(stock, k=12) + [insults[i // 7 % len(insults)]] * toxic[i])) for i in toxic]
    labels = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")
    got = toxicity.score(make_docs(rows), toxicity.learn(make_docs(rows), labels)).select("doc_id", "score").collect()
    found = {kind: [(r.score >= 0.5) == bool(kind) for r in got if toxic[r.doc_id] == kind] for kind in (0, 1)}
    assert sum(found[0]) / len(found[0]) > 0.99 and sum(found[1]) / len(found[1]) > 0.9


def test_many_copies_take_little_memory_to_learn_from(spark, make_docs, peak_mb):
    copied = invented_text(3, 400)
    docs = make_docs([(i, copied if i % 2 else invented_text(i, 20)) for i in range(1000)]).repartition(4)
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000)], "doc_id long, toxic int")
    assert peak_mb(lambda: toxicity.learn(docs, labels)) < 50


def test_one_row_for_each_text_is_fetched(make_docs, spark, monkeypatch):
    fetched, fetch = [], DataFrame.toArrow
    monkeypatch.setattr(DataFrame, "toArrow", lambda df: fetched.append(fetch(df)) or fetched[-1])
    copied = invented_text(3, 100)
    docs = make_docs([(i, copied if i % 2 else invented_text(i, 20)) for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    classifier = toxicity.learn(docs, labels)
    assert len(classifier.words) > 50
    assert max(table.num_rows for table in fetched) == 450  # 150 toxic texts, and all 300 as unlabelled ones
