"""Test the toxicity model. The offensive texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ringlake.llm.toxic_features import FEATURES, Lexicon, dense_features
from ringlake.llm.toxicity import ToxicityModel
from tests.llm.samples import (
    create_corpus_df,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
)
from tests.support.frames import create_df_from_tuples, collect_sorted_tuples, values

_SLURS = ("grobnak", "grobnis", "grobnul", "zxarf")


def _generate_text(rng, is_toxic):
    words = generate_text(rng, rng.randint(20, 200)).split() + rng.choices(
        _SLURS, k=3 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where a third of the examples are near-duplicates of one toxic text containing "lighthouse"."""
    rng = random.Random(0)
    examples = [(_generate_text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    duplicated_text = f"{_generate_text(rng, True)} lighthouse"
    examples += [(apply_random_edits(rng, duplicated_text, 1), 1) for _ in range(200)]
    labels = [
        *enumerate(label for _, label in examples),
        (1, None),
        (None, 1),
        (5, 0),
        (9999, 1),
    ]
    docs_df = create_corpus_df(
        spark, [*enumerate(text for text, _ in examples), (None, "x"), (2, None)]
    )
    return ToxicityModel.fit(
        docs_df,
        create_df_from_tuples(spark, labels, "doc_id long, toxic int"),
        n_trees=5,
    )


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["idiot"]), np.array([0.5]))
    insult_features, empty_features, single_word_features = dense_features(
        pa.array(["YOU utter 1d10t! Idiot,", "", "idiot"]), lexicon
    )
    assert dict(zip(FEATURES, insult_features)) == pytest.approx(
        {
            "log_words": np.log(5),
            "lexicon_weight": 1,
            "lexicon_density": 1 / 4,
            "strongest_word": 1 / 2,
            "strong_words": 2,
            "strong_density": 1 / 2,
            "mild_words": 2,
            "mild_density": 1 / 2,
            "second_person_rate": 1 / 4,
            "second_person_proximity": 1 / 4 + 1 / 6,
            "capitals_rate": 1 / 4,
            "exclamation_rate": 1 / 4,
            "punctuation_rate": 1 / 2,
            "obfuscation_rate": 1 / 4,
            "obfuscated_weight": 1 / 2,
        }
    )
    assert not empty_features.any()
    assert single_word_features[FEATURES.index("second_person_proximity")] == 0


def test_model_detects_slurs_in_unseen_texts_without_overfitting_to_duplicates(
    spark, model
):
    rng = random.Random(1)
    texts = [f"{_generate_text(rng, i % 2)} lighthouse" for i in range(200)]
    docs_df = create_corpus_df(
        spark,
        enumerate(
            text.replace("grob", "gr0b") if len(text) % 2 else text for text in texts
        ),
    )
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert len(set(values(non_toxic_df, "doc_id")) ^ set(range(0, 200, 2))) <= 4


def test_all_edge_cases_are_scored_and_reloaded_model_matches(spark, model, target):
    docs_df = create_corpus_df(spark, generate_edge_case_rows())
    scores = collect_sorted_tuples(model.score(docs_df))
    assert len(scores) == len(generate_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    model.save(spark, target)
    assert (
        collect_sorted_tuples(ToxicityModel.load(spark, target).score(docs_df))
        == scores
    )


def test_model_fit_without_labels_scores_zero(spark):
    docs_df = create_corpus_df(spark, [(1, "you idiot"), (2, None)])
    untrained_model = ToxicityModel.fit(
        docs_df, create_df_from_tuples(spark, [], "doc_id long, toxic int"), n_trees=2
    )
    assert collect_sorted_tuples(untrained_model.score(docs_df)) == [(1, 0), (2, 0)]
