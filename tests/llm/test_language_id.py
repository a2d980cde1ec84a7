"""Language identification by accuracy on texts that were held out."""

import random

import numpy as np

from sanctionlens.llm import language_id

# Invented languages: the same letters, put together differently.
ENDINGS = {"xa": ["ing", "the", "sh"], "xb": ["ung", "sch", "der"], "xc": ["eau", "\u00e9", "que"]}


def text_in(lang, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(ENDINGS[lang] + ["a", "n"], k=3)) for _ in range(40))


def test_held_out_accuracy(spark):
    rows = [(i, text_in(lang, i), lang) for i, lang in enumerate(list(ENDINGS) * 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(documents.where(~language_id.held_out()))
    held = documents.where(language_id.held_out())
    found = {r.doc_id: r for r in language_id.identify_languages(held, model).collect()}
    assert len(found) > 20 and all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows if i in found)


def test_blocks_of_a_long_text_count_every_gram(monkeypatch):
    text = text_in("xc", 1) * 20
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "_BLOCK", 97)
    assert np.array_equal(language_id.gram_counts(text), whole)


def test_odd_rows(spark, odd_documents):
    labelled = odd_documents.selectExpr("*", "'xa' AS lang")
    model = language_id.fit_language_model(labelled)
    found = language_id.identify_languages(odd_documents, model).collect()
    assert len(found) == odd_documents.count()
    assert all((r.lang_pred == "und") == (r.doc_id in (3, 4, 5)) for r in found)
    assert language_id.fit_language_model(labelled.limit(0)) is None
    assert language_id.identify_languages(odd_documents, None).where("lang_pred <> 'und'").count() == 0
