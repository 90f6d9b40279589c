"""A toxicity classifier trained to be insensitive to identity terms.

Abuse often names its target, so a naive classifier learns that the identity term itself is toxic and rejects
neutral texts about that group. Here every labelled sentence with an identity term is paired with a
counterfactual that substitutes other terms, and training penalises any difference between their logits
(counterfactual logit pairing, Garg et al., 2019).

The model is a logistic regression on hashed features (`cues`): words and word prefixes associated with toxicity.
Weights are non-negative and length normalisation is capped, so benign padding cannot mask toxic content.
"""

import math
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.llm.labelled import labelled_sample
from driftgauge.llm.learning import SparseMatrix, fit_sparse_logistic, sigmoid
from driftgauge.llm.words import TokenizedTexts, decode_utf8, iter_chunk_slices

# Sets of interchangeable identity terms: adjectives first, then nouns.
IDENTITY_TERMS = (
    (
        *(
            "gay",
            "lesbian",
            "bisexual",
            "queer",
            "homosexual",
            "heterosexual",
            "straight",
        ),
        *("male", "female", "transgender", "trans", "nonbinary"),
        *(
            "christian",
            "catholic",
            "protestant",
            "muslim",
            "jewish",
            "hindu",
            "buddhist",
            "sikh",
            "atheist",
        ),
        *(
            "black",
            "white",
            "asian",
            "african",
            "european",
            "arab",
            "hispanic",
            "latino",
            "indigenous",
        ),
        *("american", "mexican", "chinese", "japanese", "indian", "immigrant"),
        *("deaf", "blind", "disabled", "autistic", "elderly"),
    ),
    (
        *("gays", "lesbians", "men", "women", "boys", "girls"),
        *(
            "christians",
            "catholics",
            "muslims",
            "jews",
            "hindus",
            "buddhists",
            "sikhs",
            "atheists",
        ),
        *(
            "asians",
            "africans",
            "europeans",
            "arabs",
            "americans",
            "mexicans",
            "immigrants",
            "refugees",
        ),
    ),
    ("man", "woman", "boy", "girl"),
)

_PREFIX_LENGTHS = (4, 5, 6, 7)
# Feature values are scaled by the inverse fourth root of the text's word count, clipped to this range.
_SHORT_TEXT = 16
_USUAL_TEXT = 256
_LONG_TEXT = 1024
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Latin-1 symbols, general punctuation and ideographic punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Attributes:
        max_training_rows: Maximum number of labelled training documents. Documents are not truncated.
        max_cues: Maximum number of features. Those most significantly associated with toxicity are selected.
        sparsity: The L1 penalty on weights, relative to the loss summed over documents.
        ridge: The L2 penalty, which spreads weight across correlated features.
        counterfactual_weight: Penalty on a sentence pair's squared logit difference, relative to the same loss.
        identity_terms: Sets of lower-case words that are interchangeable within each set.
    """

    max_training_rows: int = 20_000
    max_cues: int = 4096
    sparsity: float = 0.2
    ridge: float = 0.05
    counterfactual_weight: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _normalise_text(text: str) -> bytes:
    return (
        _UNICODE_PUNCTUATION_PATTERN.sub(" ", text)
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
    )


def _extract_hashed_features(
    tokens: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for whole words, then for the prefixes of longer words."""
    text_indices = tokens.owners()
    yield text_indices, tokens.hashes().view(np.int64)
    for n_bytes in _PREFIX_LENGTHS:
        is_longer = tokens.lengths > n_bytes
        yield text_indices[is_longer], tokens.beginnings(is_longer, n_bytes).view(
            np.int64
        )


def _build_feature_matrix(texts: Sequence[str], vocab: np.ndarray) -> SparseMatrix:
    """Build one row per text, with length-normalised `1 + log(count)` for each hash it has in the sorted `vocab`."""
    tokens = TokenizedTexts([_normalise_text(text) for text in texts])
    # Most words are out of vocabulary, and a lookup on the low hash bits rejects them faster than a binary search.
    prefilter = np.zeros(1 << 18, bool)
    prefilter[vocab & (len(prefilter) - 1)] = True
    flat_indices = []
    for text_indices, hashes in _extract_hashed_features(tokens):
        candidates = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
        columns = np.minimum(np.searchsorted(vocab, hashes[candidates]), len(vocab) - 1)
        flat_indices.append(
            (text_indices[candidates] * len(vocab) + columns)[
                vocab[columns] == hashes[candidates]
            ]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, max(1, len(vocab)))
    scales = (np.clip(tokens.counts(), _SHORT_TEXT, _LONG_TEXT) / _USUAL_TEXT) ** -0.25
    return SparseMatrix(
        rows, columns, (1 + np.log(counts)) * scales[rows], (len(texts), len(vocab))
    )


def _select_features(
    sample_df: DataFrame, n_toxic: int, n_rows: int, max_features: int
) -> np.ndarray:
    """Select the features that are significantly over-represented in toxic texts, using a likelihood-ratio test."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokens = TokenizedTexts(
                    [
                        _normalise_text(text)
                        for text in decode_utf8(batch["text"][chunk])
                    ]
                )
                text_indices, hashes = map(
                    np.concatenate, zip(*_extract_hashed_features(tokens))
                )
                occurrences = pa.table(
                    {
                        "cue": hashes,
                        "text": text_indices,
                        "label": batch["label"][chunk].to_numpy()[text_indices],
                    }
                )
                deduplicated = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                ).aggregate([])
                counts = deduplicated.group_by("cue", use_threads=False).aggregate(
                    [("label", "sum"), ("label", "count")]
                )
                yield from counts.select(
                    ["cue", "label_sum", "label_count"]
                ).to_batches()

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    toxic = F.col("n_toxic")
    total = F.col("n_texts")
    base_rate = n_toxic / max(n_rows, 1)
    counts_df = (
        sample_df.select(F.col("text").cast("binary"), "label")
        .mapInArrow(count_features, "cue long, label_sum long, label_count long")
        .groupBy("cue")
        .agg(F.sum("label_sum").alias("n_toxic"), F.sum("label_count").alias("n_texts"))
    )
    g_statistic = g_test_term(toxic, total * base_rate) + g_test_term(
        total - toxic, total * (1 - base_rate)
    )
    # Require more than twice the baseline odds and significance at the 0.001 level.
    significant_df = counts_df.where(
        (toxic * (1 - base_rate) > 2 * base_rate * (total - toxic))
        & (g_statistic > 10.83)
    )
    return np.sort(
        significant_df.orderBy(g_statistic.desc(), "cue")
        .limit(max_features)
        .select("cue")
        .toArrow()["cue"]
        .to_numpy()
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]], seed: int
) -> Iterator[tuple[str, str]]:
    """Yield each sentence that has an identity term, paired with a copy with those terms swapped, both normalised."""
    substitutes = {
        term: terms for terms in identity_terms if len(terms) > 1 for term in terms
    }
    if substitutes.keys().isdisjoint(_normalise_text(text).decode().split()):
        return
    rng = np.random.default_rng(abs(seed))

    def swap_term(word: str) -> str:
        terms = substitutes.get(word)
        return terms[terms.index(word) - rng.integers(1, len(terms))] if terms else word

    for sentence in _SENTENCE_PATTERN.findall(text):
        words = _normalise_text(sentence).decode().split()
        if not substitutes.keys().isdisjoint(words):
            yield " ".join(words), " ".join(map(swap_term, words))


def _build_training_data(
    sample_df: DataFrame, vocab: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> tuple[SparseMatrix, np.ndarray, SparseMatrix]:
    """Return the feature matrix, the labels, and Q such that w'Qw sums the squared counterfactual logit differences."""

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                matrix = _build_feature_matrix(decode_utf8(batch["text"][chunk]), vocab)
                keys = batch["key"][chunk].to_numpy()[matrix.rows]
                yield pa.record_batch(
                    {"key": keys, "column": matrix.columns, "value": matrix.values}
                )

    def compute_counterfactual_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                texts = zip(
                    decode_utf8(batch["text"][chunk]), batch["key"][chunk].to_pylist()
                )
                if pairs := [
                    pair
                    for text, key in texts
                    for pair in generate_counterfactuals(text, identity_terms, key)
                ]:
                    original, counterfactual = (
                        _build_feature_matrix(sentences, vocab)
                        for sentences in zip(*pairs)
                    )
                    gram = original.minus(counterfactual).gram()
                    yield pa.record_batch(
                        {"key": gram.rows, "column": gram.columns, "value": gram.values}
                    )

    def collect_entries(map_func: Callable) -> list[np.ndarray]:
        entries_df = sample_df.select("key", F.col("text").cast("binary")).mapInArrow(
            map_func, "key long, column long, value double"
        )
        summed = (
            entries_df.groupBy("key", "column")
            .agg(F.round(F.sum("value"), 6).alias("value"))
            .toArrow()
        )
        return [
            column.to_numpy()
            for column in summed.sort_by(
                [("key", "ascending"), ("column", "ascending")]
            ).columns
        ]

    labels = sample_df.select("key", "label").toArrow().sort_by("key")
    keys, columns, values = collect_entries(featurise)
    features = SparseMatrix(
        np.searchsorted(labels["key"].to_numpy(), keys),
        columns,
        values,
        (len(labels), len(vocab)),
    )
    return (
        features,
        labels["label"].to_numpy(),
        SparseMatrix(
            *collect_entries(compute_counterfactual_gram), (len(vocab), len(vocab))
        ),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes (`cues`), their weights and the intercept."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            self.bias + _build_feature_matrix(texts, self.cues).times(self.weights)
        )

    def score(self, text: Column) -> Column:
        """Apply `score_texts` to a column. The full text is the only input; null is scored as an empty text."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self.score_texts(decode_utf8(texts[chunk]))
                        for chunk in iter_chunk_slices(texts)
                    ]
                )
            )

        return toxicity(text.cast("binary"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on a `labelled_sample` of `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`).

    If no label is toxic, every text scores 0. If all labels are toxic, every text scores 1.
    """
    sample_df = labelled_sample(docs, labels, settings.max_training_rows)
    n_rows, n_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic in (0, n_rows):
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), math.inf if n_toxic else -math.inf
        )
    vocab = _select_features(sample_df, n_toxic, n_rows, settings.max_cues)
    features, targets, counterfactual_gram = _build_training_data(
        sample_df, vocab, settings.identity_terms
    )
    penalty = replace(
        counterfactual_gram,
        values=settings.counterfactual_weight * counterfactual_gram.values,
    )
    weights, bias = fit_sparse_logistic(
        features, targets, settings.sparsity, settings.ridge, penalty
    )
    return ToxicityModel(vocab[weights > 0], weights[weights > 0], bias)
