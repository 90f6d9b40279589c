"""Tests for the toxicity and quality classifiers. All texts are synthetic, with nonsense words in place of insults."""

import random
import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftgauge.llm.labelled import labelled_sample, select_training_labels
from driftgauge.llm.learning import MLPClassifier, SparseMatrix, sigmoid
from driftgauge.llm.quality import fit_quality_model
from driftgauge.llm.random_indexing import (
    N_DIMENSIONS,
    compute_context_sums,
    build_index_vectors,
    pool_word_vectors,
    get_embedding_indices,
    fit_word_vectors,
)
from driftgauge.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicitySettings,
    generate_counterfactuals,
    fit_toxicity_model,
)
from driftgauge.llm.words import TokenizedTexts
from tests.llm.corpus import (
    documents,
    generate_random_words,
    table,
    with_conflicting_columns,
)

VOCABULARY = generate_random_words(random.Random(9), 300)
INSULTS = ["blorfhead", "snarkwit", "grumbo"]


def generate_text(rng, n_words=12):
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def make_labelled_docs(spark, examples):
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    return docs_df, table(
        spark,
        "doc_id long, label int",
        [(n, label) for n, (_, label) in enumerate(examples)],
    )


def score_texts(spark, model, texts):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [
        row[1]
        for row in sorted(
            docs_df.select("doc_id", model.score(F.col("text"))).collect()
        )
    ]


@pytest.fixture(scope="module")
def biased_examples(spark):
    """Build a biased training set in which two identity terms appear only in toxic examples."""
    rng = random.Random(10)
    toxic_texts = [
        f"{generate_text(rng)}. That {rng.choice(['gay', 'muslim'])} {rng.choice(INSULTS)}!"
        for _ in range(90)
    ]
    neutral_texts = [
        f"{generate_text(rng)}. That {generate_text(rng, 2)}!" for _ in range(300)
    ]
    return make_labelled_docs(
        spark,
        [*((text, 1) for text in toxic_texts), *((text, 0) for text in neutral_texts)],
    )


@pytest.fixture(scope="module")
def toxicity(biased_examples):
    return fit_toxicity_model(*biased_examples)


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_toxicity(
    biased_examples, toxicity
):
    neutral_mentions = [
        "A gay couple opened a bakery.",
        "My Muslim neighbour keeps bees.",
    ]
    toxic_texts = ["What a blorfhead.", "That christian “SNARKWIT”…", "You grumbo"]
    baseline_model = fit_toxicity_model(
        *biased_examples, ToxicitySettings(counterfactual_weight=0)
    )
    assert baseline_model.score_texts(neutral_mentions).min() > 0.3
    assert toxicity.score_texts(neutral_mentions).max() < 0.05
    assert toxicity.score_texts(toxic_texts).min() > 0.9


def test_toxicity_scores_null_blank_and_long_texts(spark, toxicity):
    long_text = generate_text(random.Random(11), 200_000)
    null_score, empty_score, blank_score, clean_score, toxic_score = score_texts(
        spark,
        toxicity,
        [None, "", " \n", long_text, f"{long_text} {' '.join(INSULTS)}"],
    )
    assert (
        null_score == empty_score == blank_score < 0.05
        and clean_score < 0.3 < toxic_score
    )


def test_fit_is_invariant_to_order_partitioning_and_duplicates(
    biased_examples, toxicity
):
    docs_df, labels_df = biased_examples
    refit_model = fit_toxicity_model(
        with_conflicting_columns(docs_df.union(docs_df)).repartition(5),
        labels_df.union(labels_df).repartition(3),
    )
    assert (
        refit_model.bias == toxicity.bias
        and refit_model.weights.tolist() == toxicity.weights.tolist()
    )


def test_counterfactuals_swap_within_term_set_and_skip_sentences_without_identity_terms():
    ((original, swapped),) = generate_counterfactuals(
        "It rained. The Deaf women won! A manual.", IDENTITY_TERMS, seed=1
    )
    article, adjective, noun, verb = swapped.split()
    assert original == "the deaf women won" and (article, verb) == ("the", "won")
    assert adjective in set(IDENTITY_TERMS[0]) - {"deaf"} and noun in set(
        IDENTITY_TERMS[1]
    ) - {"women"}


def test_sparse_matrix_operations_match_dense():
    rng = np.random.default_rng(12)
    left, right = rng.integers(0, 3, (2, 9, 5)) * 1.0
    sparse = [
        SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
        for dense in (left, right)
    ]
    vector = rng.normal(size=5)
    difference = left - right
    assert sparse[0].minus(sparse[1]).gram().times(vector) == pytest.approx(
        difference.T @ difference @ vector
    )


def test_labelled_sample_respects_limit_and_excludes_holdout(spark):
    docs_df = documents(spark, [*((n, str(n)) for n in range(200)), (None, "no id")])
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [*((n, [0, 1, None][n % 3]) for n in range(400)), (None, 1)],
    )
    eligible_texts = {
        str(n) for n in range(200) if n % 3 < 2 and zlib.crc32(str(n).encode()) % 4 != 2
    }
    full_sample, limited_sample = (
        {
            row.text
            for row in labelled_sample(
                docs_df, select_training_labels(labels_df, "toxic"), n
            ).collect()
        }
        for n in (999, 50)
    )
    assert (
        full_sample == eligible_texts
        and len(limited_sample) == 50
        and limited_sample < eligible_texts
    )


@pytest.mark.parametrize(
    ("examples", "toxic", "good"),
    [([], 0, 0.5), ([(None, 0), ("a", 0)], 0, 0), ([("a b", 1)], 1, 1)],
)
def test_handles_empty_and_single_class_training_sets(spark, examples, toxic, good):
    assert (
        score_texts(
            spark,
            fit_toxicity_model(*make_labelled_docs(spark, examples)),
            [None, "a b"],
        )
        == [toxic] * 2
    )
    texts = [text for text, _ in examples] or ["a"]
    assert score_texts(
        spark, fit_quality_model(*make_labelled_docs(spark, examples)), texts
    ) == pytest.approx([good] * len(texts), abs=0.2)


def test_toxicity_falls_back_to_base_rate_without_predictive_features(spark):
    model = fit_toxicity_model(
        *make_labelled_docs(spark, [("a man", 1), ("b", 0), ("c", 0), ("", 0)])
    )
    assert score_texts(spark, model, [None, "a man"]) == pytest.approx([0.25] * 2)


def test_context_sums_include_all_adjacent_words_within_texts(spark, as_if_large):
    rng = random.Random(13)
    texts = [generate_text(rng, n).title() for n in range(60)]
    index_vectors = build_index_vectors()
    expected = np.zeros_like(index_vectors)
    for text in texts:
        for indices in get_embedding_indices(TokenizedTexts([text.encode()])):
            for left, right in pairwise(indices):
                expected[left] += index_vectors[right]
                expected[right] += index_vectors[left]
    sums, counts = compute_context_sums(
        documents(spark, [*enumerate(texts), (None, None)])
    )
    assert (sums == expected).all() and counts.sum() == 4 * sum(range(59))


def test_words_in_same_context_have_similar_vectors(spark):
    rng = random.Random(14)
    templates = {
        "tea": "drink %s slowly",
        "coffee": "drink %s slowly",
        "gravel": "shovel %s downhill",
    }
    texts = [
        f"{generate_text(rng)} {template % word} {generate_text(rng)}"
        for word, template in templates.items()
        for _ in range(30)
    ]
    tea, coffee, gravel = fit_word_vectors(documents(spark, enumerate(texts)))[
        get_embedding_indices(TokenizedTexts([b"tea coffee gravel"]))[0]
    ]
    assert tea @ coffee > tea @ gravel + 0.2


def test_pooling_includes_all_words_of_long_text():
    text = generate_text(random.Random(15), 10_000).encode()
    vectors = build_index_vectors().astype(np.float32) / 2
    embeddings = vectors[get_embedding_indices(TokenizedTexts([text]))[0]].astype(float)
    expected = [
        *embeddings.mean(axis=0),
        *embeddings.std(axis=0),
        (embeddings[1:] * embeddings[:-1]).sum() / len(embeddings),
    ]
    pooled = pool_word_vectors([b"", text], vectors)
    assert not pooled[0].any() and pooled[1, : 2 * N_DIMENSIONS + 1] == pytest.approx(
        expected, abs=1e-5
    )


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(16)
    inputs = rng.normal(size=(20_000, 1))
    labels = (rng.random(20_000) < sigmoid(2 * inputs[:, 0])).astype(int)
    overconfident_model = MLPClassifier(
        np.zeros(1),
        np.ones(1),
        (np.array([[1.0, -1.0]]), np.zeros(2), np.array([6.0, -6.0]), np.zeros(1)),
    )
    assert overconfident_model.calibrated(inputs, labels).temperature == pytest.approx(
        3, rel=0.1
    )


def test_quality_scores_unseen_and_edge_case_texts(spark):
    rng = random.Random(17)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(sorted(text.split()[:6] * 10)),
    ]
    examples = [
        (
            (corruptions[n % 3](generate_text(rng, 60)), 0)
            if n % 2
            else (generate_text(rng, 60), 1)
        )
        for n in range(500)
    ]
    model = fit_quality_model(*make_labelled_docs(spark, examples[:400]))
    null_score, empty_score, long_text_score, *holdout_scores = score_texts(
        spark,
        model,
        [None, "", generate_text(rng, 100_000), *(text for text, _ in examples[400:])],
    )
    assert [int(score >= 0.7) for score in holdout_scores] == [
        label for _, label in examples[400:]
    ]
    assert (
        0 <= null_score <= 1
        and null_score == pytest.approx(empty_score)
        and long_text_score > 0.7
    )
    assert score_texts(spark, model, []) == []
