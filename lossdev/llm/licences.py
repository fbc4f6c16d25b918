"""Licence notice detection with a trained paragraph classifier and template matching.

A multinomial logistic regression over word unigrams and bigrams separates the licence families from an unknown class:
ordinary prose and notices of other licences. It is trained on corpus paragraphs and on templates augmented with word
dropout and surrounding prose. Its temperature and the unknown class's logit offset are calibrated on held-out examples.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.llm.documents import with_text_metrics, apply_text_udf
from lossdev.llm.frames import bounded_sample
from lossdev.llm.licence_templates import (
    FAMILIES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    OTHER_LICENCE_NAMES,
    VERSIONS,
    LicenceFamily,
)
from lossdev.llm.words import (
    ALPHANUMERIC_LOWER,
    hash_ngrams,
    find_run_bounds,
    split_words,
)

UNKNOWN = "unknown"
EXAMPLES_PER_FAMILY = 300
WORD_DROPOUT_RATE = 0.04
HELD_OUT_EVERY = 4
TEMPERATURES = np.geomspace(0.25, 4, 17)
UNKNOWN_OFFSETS = np.linspace(-3, 3, 13)

MIN_PROBABILITY = 0.2
MIN_SIMILARITY = 0.8
FRAGMENT_WORDS = 10
FINDINGS_SCHEMA = (
    "n_paragraphs long, unknown_probability double, "
    "findings array<struct<paragraph: int, family: string, probability: double, similarity: double>>"
)


def _bigrams(text: bytes) -> set[tuple[bytes, bytes]]:
    words = _normalise_spelling(text).translate(ALPHANUMERIC_LOWER).split()
    return set(zip(words, words[1:]))


def _normalise_spelling(text: bytes) -> bytes:
    return text.replace(b"icence", b"icense")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class LicenceModel:
    """A licence classifier and its templates. Features are the templates' n-grams; class 0 is the unknown class."""

    def __init__(self, families: Mapping[str, LicenceFamily]):
        self.classes = [UNKNOWN, *families]
        family_texts = [
            [*family.names, *family.passages] for family in families.values()
        ]
        self.templates = [
            [],
            *([_bigrams(text.encode()) for text in texts] for texts in family_texts),
        ]
        names = [name for family in families.values() for name in family.names]
        corpus = [*HARD_NEGATIVES, *(text for texts in family_texts for text in texts)]
        corpus += [
            notice.format(name)
            for notice, name in product(
                NOTICE_TEMPLATES, [*names, *OTHER_LICENCE_NAMES]
            )
        ]
        corpus += [name + version for name, version in product(names, VERSIONS)]
        self.vocabulary = np.unique(self._ngrams([text.encode() for text in corpus])[0])
        self.weights = np.zeros((len(self.vocabulary), len(self.classes)))
        self.intercepts = np.zeros(len(self.classes))

    @staticmethod
    def _ngrams(paragraphs: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        words = split_words(
            list(map(_normalise_spelling, paragraphs)), ALPHANUMERIC_LOWER
        )
        return tuple(
            map(np.concatenate, zip(hash_ngrams(words, 1), hash_ngrams(words, 2)))
        )

    def features(self, paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the sparse binary paragraph-by-n-gram matrix, in row-major order."""
        hashes, rows = self._ngrams(paragraphs)
        columns = np.searchsorted(self.vocabulary, hashes)
        in_vocabulary = self.vocabulary.take(columns, mode="clip") == hashes
        flat_indices = np.sort(
            rows[in_vocabulary] * len(self.vocabulary) + columns[in_vocabulary]
        )
        return np.divmod(
            flat_indices[find_run_bounds(flat_indices)[:-1]], len(self.vocabulary)
        )

    def feature_lists(self, paragraphs: Sequence[bytes]) -> list[list[int]]:
        rows, columns = self.features(paragraphs)
        return [
            part.tolist()
            for part in np.split(
                columns, np.searchsorted(rows, np.arange(len(paragraphs)))[1:]
            )
        ]

    def probabilities(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        rows, columns = self.features(paragraphs)
        scores = [
            np.bincount(rows, weights[columns], len(paragraphs))
            for weights in self.weights.T
        ]
        return _softmax(np.stack(scores, axis=1) + self.intercepts)

    def similarity(self, bigrams: set, label: int) -> float:
        """Return the highest bigram overlap coefficient with a family's templates, penalising very short paragraphs."""
        size = max(len(bigrams), FRAGMENT_WORDS - 1)
        return max(
            len(bigrams & template) / max(min(len(template), size), 1)
            for template in self.templates[label]
        )


def scan_licences(
    docs: DataFrame, model: LicenceModel, paragraph_break: str = r"\n"
) -> DataFrame:
    """Classify every paragraph of every text, and verify each likely family against its templates.

    Rows are scanned independently, so duplicate rows get the same result and empty input gives empty output. Null and
    blank texts have no paragraphs or licences, and an unknown probability of 1. A paragraph may match several families.

    Returns:
        The documents with ``n_paragraphs``; ``findings``, each holding a zero-based paragraph index, a family, its
        probability and its template similarity; ``licences``, the sorted families confirmed by template matching; and
        ``unknown_probability``, the minimum probability of the unknown class across the paragraphs.
    """
    separator = re.compile(paragraph_break.encode())

    def scan_batch(texts: list[bytes]) -> dict[str, Sequence]:
        paragraphs = [
            [part for part in separator.split(text) if part.strip()] for text in texts
        ]
        positions = [
            (row, index)
            for row, parts in enumerate(paragraphs)
            for index in range(len(parts))
        ]
        probs = model.probabilities([part for parts in paragraphs for part in parts])
        findings = [[] for _ in texts]
        unknown_probs = np.ones(len(texts))
        np.minimum.at(
            unknown_probs, np.array([row for row, _ in positions], int), probs[:, 0]
        )
        for flat_index, label in (
            np.argwhere(probs[:, 1:] >= MIN_PROBABILITY) + [0, 1]
        ).tolist():
            row, index = positions[flat_index]
            similarity = model.similarity(_bigrams(paragraphs[row][index]), label)
            findings[row].append(
                (index, model.classes[label], probs[flat_index, label], similarity)
            )
        return {
            "n_paragraphs": list(map(len, paragraphs)),
            "unknown_probability": unknown_probs,
            "findings": findings,
        }

    confirmed = F.filter(
        "findings", lambda finding: finding["similarity"] >= MIN_SIMILARITY
    )["family"]
    return with_text_metrics(docs, scan_batch, FINDINGS_SCHEMA).withColumn(
        "licences", F.sort_array(F.array_distinct(confirmed))
    )


def fit_licences(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_examples: int = 3000,
    seed: int = 0,
) -> LicenceModel:
    """Train and calibrate the classifier, using one paragraph each from up to ``max_examples`` documents as negatives.

    Paragraphs that match a template are excluded from that sample. With no documents, only the templates are used.
    """
    model = LicenceModel(families)
    rng = random.Random(seed)
    prose_features = [[], *_sample_prose_features(docs, model, max_examples)]
    labels, texts = zip(*_generate_synthetic_examples(families, rng))
    examples = [(0, features) for features in prose_features]
    for label, features in zip(labels, model.feature_lists(texts)):
        examples.append(
            (
                label,
                sorted(
                    {
                        *features,
                        *(rng.choice(prose_features) if rng.random() < 0.5 else ()),
                    }
                ),
            )
        )
    rng.shuffle(examples)
    held_out = examples[::HELD_OUT_EVERY]
    del examples[::HELD_OUT_EVERY]
    _train(docs.sparkSession, model, examples)
    _calibrate(model, held_out)
    return model


def _sample_prose_features(
    docs: DataFrame, model: LicenceModel, limit: int
) -> list[list[int]]:
    def extract_features(paragraphs: list[bytes]) -> dict[str, Sequence]:
        labels = range(1, len(model.classes))
        similarities = [
            max(model.similarity(bigrams, label) for label in labels)
            for bigrams in map(_bigrams, paragraphs)
        ]
        return {"features": model.feature_lists(paragraphs), "similarity": similarities}

    lines = docs.select(
        F.xxhash64("text").alias("draw"), F.split("text", "\n").alias("lines")
    )
    candidates = lines.select(
        "draw", F.col("lines")[F.pmod("draw", F.array_size("lines"))].alias("paragraph")
    )
    extracted = apply_text_udf(
        extract_features, "features array<int>, similarity double", "paragraph"
    )
    sample = (
        bounded_sample(candidates, F.xxhash64("draw"), limit)
        .select(extracted.alias("found"))
        .collect()
    )
    return sorted(
        row.found.features for row in sample if row.found.similarity < MIN_SIMILARITY
    )


def _generate_synthetic_examples(
    families: Mapping[str, LicenceFamily], rng: random.Random
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(label, text)`` examples built from notices and passage fragments with random word dropout."""
    negatives = [(0, LicenceFamily(OTHER_LICENCE_NAMES, HARD_NEGATIVES))] * 4
    for label, family in [*negatives, *enumerate(families.values(), 1)]:
        for _ in range(EXAMPLES_PER_FAMILY):
            text = rng.choice(family.names + family.passages)
            if text in family.names:
                words = rng.choice(NOTICE_TEMPLATES).split()
                retained_words = [
                    word
                    for word in words
                    if word == "{}" or rng.random() > WORD_DROPOUT_RATE
                ]
                yield label, " ".join(retained_words).format(
                    text + rng.choice(VERSIONS)
                ).encode()
            elif len(words := text.split()) > FRAGMENT_WORDS:
                start = rng.randrange(len(words) - FRAGMENT_WORDS + 1)
                fragment = words[
                    start : rng.randint(start + FRAGMENT_WORDS, len(words))
                ]
                yield label, " ".join(
                    word for word in fragment if rng.random() > WORD_DROPOUT_RATE
                ).encode()
            else:
                yield label, text.encode()


def _train(
    spark: SparkSession, model: LicenceModel, examples: list[tuple[int, list[int]]]
) -> None:
    n_features = len(model.vocabulary)
    rows = [
        (float(label), Vectors.sparse(n_features, features, [1.0] * len(features)))
        for label, features in examples
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50
    )
    fitted = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    )
    model.weights, model.intercepts = (
        fitted.coefficientMatrix.toArray().T,
        fitted.interceptVector.toArray(),
    )


def _calibrate(model: LicenceModel, held_out: list[tuple[int, list[int]]]) -> None:
    """Apply the temperature and unknown-class logit offset that maximise the held-out log-likelihood."""
    logits = (
        np.array([model.weights[features].sum(axis=0) for _, features in held_out])
        + model.intercepts
    )
    label_indices = np.arange(len(held_out)), [label for label, _ in held_out]
    is_unknown = np.arange(len(model.classes)) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        return np.log(
            _softmax(logits / params[0] + params[1] * is_unknown)[label_indices]
        ).sum()

    temperature, offset = max(
        product(TEMPERATURES, UNKNOWN_OFFSETS), key=log_likelihood
    )
    model.weights, model.intercepts = (
        model.weights / temperature,
        model.intercepts / temperature + offset * is_unknown,
    )
