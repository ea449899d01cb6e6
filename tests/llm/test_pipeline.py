"""Every stage from documents to packed sequences, alone and one after the other."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents

#: Names that the stages use themselves.
CLASHING = ("lang_pred", "kept_text", "taken", "size", "copy", "component_id", "bits", "Score")
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(autouse=True)
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def _texts() -> tuple[list[str | None], list[str | None]]:
    """Made-up texts of two languages, with copies, a shared passage and rejects."""
    draw = random.Random(5)
    english, german = ("the house of old stones with green water".split(), "das Haus über der alten Straße und Wasser".split())

    def prose(words: list[str], size: int) -> str:
        return " ".join(draw.choice(words) + str(draw.choice("abcdefgh")) for _ in range(size))

    passage = prose(english, 60)
    texts = [prose(english if i % 2 else german, draw.randint(80, 200)) for i in range(40)]
    texts[10] += " " + passage
    texts[20] = passage + " " + texts[20]
    texts += [texts[3], texts[3], None, "", "12 !?", "x"]
    return texts, ["en" if i % 2 else "de" for i in range(40)] + [None] * 6


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with repeated rows, a row without an id, nulls and clashing columns."""
    texts, langs = _texts()
    rows = documents(spark, texts, [("web", "web", "book", None)[i % 4] for i in range(len(texts))], langs)
    rows = rows.unionByName(rows.where("doc_id = 5")).unionByName(rows.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))
    return rows.withColumns({name: F.lit("own") for name in CLASHING}).cache()


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_odd_and_empty_tables(spark, corpus, name):
    for docs in (corpus, corpus.limit(0), corpus.withColumns({c: F.lit(None).cast(t) for c, t in corpus.dtypes})):
        result = STAGES[name](spark, docs, "")
        found = result.collect()
        if name != list(STAGES)[-1]:
            assert result.dtypes == docs.dtypes
            assert {row.copy for row in found} <= {"own", None}


def test_language_stage_rejects_texts_without_letters(spark, corpus):
    kept = {row.doc_id: row.lang for row in STAGES["language identification"](spark, corpus, "").collect()}
    assert set(kept) == {*range(42), 45}
    assert all(kept[i] == ("en" if i % 2 else "de") for i in range(40))


def test_language_stage_keeps_unlabelled_documents(spark):
    docs = documents(spark, ["Some words.", None, "", "12 !?", "Ein Satz."], langs=[None] * 5)
    kept = STAGES["language identification"](spark, docs, "").collect()
    assert sorted((row.doc_id, row.lang) for row in kept) == [(0, None), (4, None)]


def test_one_document_of_each_group_stays(spark, corpus):
    kept = sorted(row.doc_id for row in STAGES["near-duplicate removal"](spark, corpus, "").collect())
    assert [i for i in kept if i in (3, 40, 41)] == [3]
    assert kept.count(5) == 2
    assert set(range(40)) <= set(kept)


def test_later_copy_of_a_passage_goes(spark, corpus):
    texts, _ = _texts()
    kept = {row.doc_id: row for row in STAGES["repeated passage removal"](spark, corpus, "").collect()}
    assert kept[10].text == texts[10]
    assert kept[20].text == " ".join(texts[20].split()[60:])
    assert kept[20].n_chars == len(kept[20].text)
    assert kept[40].text == ""


def test_pipeline_packs_what_the_stages_kept(spark, corpus, scratch_dir):
    corpus.write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert packed and {row.doc_id for row in packed} <= set(range(40)) | {45}
    ends = {}
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096
