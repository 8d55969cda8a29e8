"""The whole pipeline on invented documents, and each stage on odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm.packing import END_ID
from tests.llm.conftest import invented_text
from tests.llm.test_toxicity import invented_corpus


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows, toxic = invented_corpus()
    passage = invented_text(1, 60)
    rows = [(i, t) for i, t in rows if i < 600]
    rows += [(1000, invented_text(5000, 90)), (1001, " \n".join(invented_text(5000, 90).split())), (1002, invented_text(5000, 89)),
             *((i, f"{invented_text(i, 40)} {passage} {invented_text(i + 7000, 40)}") for i in (1003, 1004))]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(path + "/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in toxic.items() if i < 600], "doc_id long, toxic int").write.parquet(path + "/labels.parquet")
    return path


def test_stages_act_and_odd_rows_pass(spark, make_docs, odd_rows, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert stage(spark, make_docs(odd_rows), folder).count() > 0
        assert stage(spark, make_docs([]), folder).count() == 0
    assert not {0, 6, 12} & ids[0] and 1000 in ids[0]
    assert 1001 in ids[0] and 1001 not in ids[1] and 1002 in ids[1] and 1002 not in ids[2]
    assert ids[2] == ids[3] == ids[4] >= {1000, 1003, 1004}


def test_a_copy_goes_even_if_its_id_has_another_text(spark, make_docs):
    docs = make_docs([(1, "one text"), (2, "one  text"), (2, "another text"), (2, "another text"), (3, None)])
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == [(1, "one text"), (2, "another text"), (3, "")]


def test_texts_under_one_id_and_without_id_pass_all_stages(spark, make_docs, folder):
    passage = invented_text(1, 60)
    near = invented_text(8001, 90)
    rows = [(2000, near), (2001, near + " more"), (2001, invented_text(8002, 80)), (2001, invented_text(8003, 20)), (2002, passage),
            (2003, f"{invented_text(8004, 40)} {passage}"), (2003, invented_text(8005, 300)),
            (None, invented_text(8006, 70)), (None, invented_text(8007, 70)), (None, f"{invented_text(8008, 70)} {passage}"), (None, near + " again")]
    docs = make_docs(rows)
    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        left.append(docs.collect())
    texts = [sorted((str(r.doc_id), r.text) for r in stage) for stage in left[:4]]
    given = [(str(i), t) for i, t in rows]
    assert texts[0] == texts[1] == sorted(given)
    assert texts[2] == sorted(r for r in given if not r[1].startswith(near + " "))
    assert [(i, t.strip()) for i, t in texts[3]] == [(i, t if i == "2002" else t.replace(passage, "").strip()) for i, t in texts[2]]
    assert sorted(str(r.doc_id) for r in left[4]) == [i for i, _ in texts[3]]


def test_copies_under_one_id_go(spark, make_docs):
    left = corpus_pipeline.drop_exact_copies(spark, make_docs([(1, "a b"), (1, "a  b"), (None, "c"), (None, "c"), (None, "d")]), "")
    assert sorted((str(r.doc_id), r.text.split()) for r in left.collect()) == [("1", ["a", "b"]), ("None", ["c"]), ("None", ["d"])]


def test_packed_sequences_hold_the_tokens(spark, make_docs, odd_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = [*odd_rows, (None, "one"), (None, "another")]
    got, tokens = corpus_pipeline.pack(spark, make_docs(rows), "").collect(), {}
    for r in sorted(got, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length
        tokens.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [END_ID] for i, t in odd_rows}
    assert len(want[7]) > 2048 and all(tokens[i] == ids for i, ids in want.items() if i != 8)
    assert sorted(tokens[8]) == sorted(2 * want[8])
    assert sum(r.length for r in got if r.doc_id is None) == sum(len(library.encode(t).ids) + 1 for t in ("one", "another"))
