import random

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import toxicity
from stayline.llm.subwords import extract_subwords
from stayline.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)
from stayline.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_doc_ids,
    random_text,
)
from tests.support import collect_rows

# Made-up insults, plus misspellings that never appear in the training data.
INSULTS = ["snarglewort", "blightmonger", "grotchling"]
MISSPELLED_INSULTS = ["snarglew0rt", "BLIGHTMONGR!", "grottchlings"]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join([random_text(seed, 57), *random.Random(seed).choices(insults, k=3)])


DOCS = [
    (i, make_toxic_text(i, INSULTS) if i % 5 == 0 else random_text(i, 60))
    for i in range(500)
]
LABELS = [(i, int(i % 5 == 0)) for i in range(500)]


def train_model(spark, docs=DOCS, labels=LABELS, num_partitions=3, **settings):
    labels_df = create_small_df(spark, labels, "doc_id long, toxic int")
    docs_df = create_documents_df(spark, docs, num_partitions)
    return train_toxicity(docs_df, labels_df, ToxicitySettings(**settings))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def test_subwords_are_character_ngrams_with_boundary_markers():
    _, ngrams = extract_subwords(pa.array(["Über, über tuber a"]))
    assert ngrams.lengths.tolist() == [10, 10, 14, 1]
    assert set(ngrams[0]) == set(ngrams[1])
    assert len(set(ngrams[0]) & set(ngrams[2])) == len(["ber", "er>", "ber>"])


def test_model_generalizes_to_unseen_texts_and_misspellings(model):
    seeds = range(1000, 1100)
    assert model.score(pa.array([random_text(seed, 60) for seed in seeds])).max() < 0.3
    assert (
        model.score(pa.array([make_toxic_text(seed, INSULTS) for seed in seeds])).min()
        > 0.9
    )
    assert (
        model.score(
            pa.array([make_toxic_text(seed, MISSPELLED_INSULTS) for seed in seeds])
        ).min()
        > 0.3
    )


def test_scoring_does_not_truncate_long_text(model):
    text = " ".join([random_text(7, 60_000), *INSULTS * 1000])
    assert model.score(pa.array([text]))[0] > 0.9


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark, model):
    docs_df = create_documents_df(
        spark,
        [*with_doc_ids(EDGE_CASE_TEXTS), (3, "one"), (None, "two"), (99, DOCS[0][1])],
    )
    scores = dict(docs_df.select("doc_id", toxicity_score(model)).collect())
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    assert drop_toxic(docs_df, model).exceptAll(docs_df).isEmpty()
    assert [
        row.doc_id for row in docs_df.exceptAll(drop_toxic(docs_df, model)).collect()
    ] == [99]


def test_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, model
):
    invalid_labels = [(1, None), (2, 7), (None, 1), (9999, 1), (0, 0)]
    retrained_model = train_model(
        spark,
        [*DOCS, *DOCS[:40], (None, "x")],
        [*LABELS, *LABELS[:9], *invalid_labels],
        7,
    )
    assert np.array_equal(retrained_model.vocabulary, model.vocabulary)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_is_capped_and_reweighted_to_class_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_classifier", lambda *args: args[2:4])
    labels, sample_weights = train_model(spark, max_training_rows=100)
    assert 70 < len(labels) <= 100 and 0.35 < labels.mean() < 0.65
    assert np.bincount(labels, sample_weights) == pytest.approx([400, 100])


def test_tight_memory_limit_drops_rows_but_keeps_predictive_subwords(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit_classifier", lambda *args: args[:3])
    vocabulary, bags, labels = train_model(spark, max_entries=6000)
    assert len(bags.shares) <= 6000 and len(labels) < len(DOCS)
    assert set(extract_subwords(pa.array(INSULTS))[1].values) <= set(vocabulary)


@pytest.mark.parametrize(
    ("docs", "labels"), [([], []), (DOCS, []), (DOCS, [(1, 0), (2, 0)])]
)
def test_model_trained_without_positive_examples_flags_nothing(spark, docs, labels):
    trivial_model = train_model(spark, docs, labels)
    assert trivial_model.score(pa.array(["", DOCS[0][1]])).tolist() == [0, 0]
    assert len(
        collect_rows(drop_toxic(create_documents_df(spark, docs), trivial_model))
    ) == len(docs)


def test_save_and_load_preserves_classifier_scores(spark, model, tmp_path):
    toxicity.save_classifier(spark, model, str(tmp_path / "model.npz"))
    loaded_model = toxicity.load_classifier(spark, str(tmp_path / "model.npz"))
    texts = pa.array([text for _, text in DOCS])
    assert np.array_equal(loaded_model.score(texts), model.score(texts))
