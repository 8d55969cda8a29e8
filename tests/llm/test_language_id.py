"""Languages of pages, on invented pages whose language is known."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import language_id

#: Invented words of two invented languages.
WORDS = {"xx": "the and thing with reading ofthe".split(), "yy": "der und schlicht ung einicht zuber".split()}


def say(draw, lang, n):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_accuracy_and_odd_pages(spark):
    draw = random.Random(1)
    docs = spark.createDataFrame([(i, say(draw, lang, 40), lang) for i in range(40) for lang in WORDS] + [(99, None, None)], "doc_id long, text string, lang string")
    pages, truth = [], {}
    for i in range(200):
        lang = draw.choice(list(WORDS))
        body = say(draw, lang, draw.choice([0, 3, 50]))
        truth[i] = lang
        pages.append((i, f"https://h{i % 9}.{lang}site.org/{lang}/{i}", f'<html lang="{lang}"><nav>other</nav><script>var x</script><p>{body}</p>', "x"))
    pages += [(500, None, None, None), (501, "", "", None), (501, "", "", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    letters = language_id.letter_model(docs)
    got = language_id.identify(table, letters).collect()
    assert len(got) == len(pages)
    assert all(r.lang == truth[r.page_id] for r in got if r.page_id in truth)
    assert all(r.lang in WORDS and 0 < r.probability <= 1 for r in got)
    assert language_id.identify(table.limit(0), letters).count() == 0
    assert {r.lang for r in language_id.identify(table, language_id.letter_model(docs.limit(0))).collect()} == {None}


def test_probabilities_against_plain_counting(spark):
    draw = random.Random(2)
    docs = spark.createDataFrame([(say(draw, lang, 40), lang) for _ in range(9) for lang in WORDS], "text string, lang string")
    letters = language_id.letter_model(docs)
    pages = []
    for i in range(60):
        host, declared = draw.choice(["a.one.org", "b.one.org", "c.two.net", f"alone{i}.site{i}.com"]), draw.choice(["xx", "yy", "zz"])
        pages.append((i, host, declared, say(draw, draw.choice(list(WORDS)), draw.choice([0, 1, 2]))))
    got = {r.page_id: r for r in language_id.identify(spark.createDataFrame(
        [(i, f"http://{host}/", f"<html lang={declared}>{text}") for i, host, declared, text in pages], "page_id long, url string, html string"), letters).collect()}

    text_scores, best = {}, {}
    for i, _, _, text in pages:
        data = np.frombuffer(f" {text}".encode(), np.uint8)
        text_scores[i] = letters.log_chance[:, language_id.sequences(data, np.array([0, len(data)]))[1]].sum(axis=1) / 3
        best[i] = int(np.argmax(text_scores[i])) if text else None
    for i, host, declared, _ in pages:
        others = [page for page in pages if page[0] != i]

        def votes(same) -> np.ndarray:
            found = Counter(best[page[0]] for page in others if same(page))
            return np.array([found[0], found[1]], float)

        def share(of: np.ndarray) -> np.ndarray:
            return of / of.sum()

        def over(counted: np.ndarray, above: np.ndarray) -> np.ndarray:
            return share(counted + language_id.SMOOTHING * above)

        everywhere = share(votes(lambda page: True) + 1)
        domain = over(votes(lambda page: page[1].split(".")[1:] == host.split(".")[1:]), everywhere)
        total = (text_scores[i] + np.log(over(votes(lambda page: page[1] == host), domain))
                 + np.log(over(votes(lambda page: page[2] == declared), everywhere) / everywhere)
                 + np.log(over(votes(lambda page: page[1].split(".")[-1] == host.split(".")[-1]), everywhere) / everywhere))
        assert got[i].lang == letters.languages[int(np.argmax(total))]
        assert got[i].probability == pytest.approx(1 / sum(math.exp(x - total.max()) for x in total))
