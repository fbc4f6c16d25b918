"""Score document toxicity from the clauses matched by a weighted finite-state grammar.

Labels are used to learn additional insult stems and to calibrate a document's matched clause weights into a
probability. A score depends only on the text.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.documents import with_text_metrics, encode_utf8
from lossdev.llm.frames import bounded_sample, workspace
from lossdev.llm.toxicity_grammar import HARM, INSULT, OTHER, WORD_CLASSES, Grammar
from lossdev.llm.words import offsets

TOKEN_PATTERN = re.compile(r'[^\W_]+(?:\'(?:t|ll|re|s)\b)?|["“”„«»]')
CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]|,(?!\s*[\"“„«])")
KNOWN_WORDS = {
    word: kind for kind, words in WORD_CLASSES.items() for word in words.split()
}

# A stem is a prefix of a longer word or, if it ends in a space, a whole word.
STEM_LENGTHS = range(3, 13)
MAX_FORMS_PER_TEXT = 3
MIN_PRECISION = 0.6
MIN_GAIN = 10.0
EXPLAINED = 0.25
STEM_COUNT_DTYPE = np.dtype([("stem", "<i4"), ("forms", "u1")])

# Prior log-odds coefficients: intercept, total clause weight, and clause weight per hundred words.
PRIOR = (-4.0, 2.5, 3.0)
PRIOR_STRENGTH = 0.5
SHORT_TEXT_WORDS = 20
NEWTON_STEPS = 50


class ToxicityModel:
    """Toxicity classifier combining a grammar and a lexicon. The defaults cover common abusive English."""

    def __init__(
        self, stems: Iterable[str] = (), coefficients: Sequence[float] = PRIOR
    ):
        self.stems = tuple(sorted(stems))
        self.coefficients = np.array(coefficients)
        self.grammar = Grammar()
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for trigger in [
            *self.stems,
            *(word for word, kind in KNOWN_WORDS.items() if kind in (INSULT, HARM)),
        ]:
            self.triggers.add_word(trigger.rstrip())
        self.triggers.make_automaton()

    def _word_class(self, word: str) -> int:
        return KNOWN_WORDS.get(
            word,
            (
                INSULT
                if word[:-1].startswith(self.stems) or f"{word} " in self.stems
                else OTHER
            ),
        )

    def clauses(self, text: str) -> list[tuple[float, str]]:
        """Return the weight and text of each matched clause. Only clauses with an insult or a harm verb can match."""
        text = _normalise_text(text)
        hits = [
            end
            for end, length in self.triggers.iter(text)
            if end < length or not text[end - length].isalnum()
        ]
        if not hits:
            return []
        bounds = [
            0,
            *(delimiter.end() for delimiter in CLAUSE_END_PATTERN.finditer(text)),
            len(text),
        ]
        clauses = [
            text[bounds[i - 1] : bounds[i]].strip()
            for i in sorted({bisect_right(bounds, hit) for hit in hits})
        ]
        scored_clauses = [
            (
                self.grammar.weigh(
                    map(self._word_class, TOKEN_PATTERN.findall(clause))
                ),
                clause,
            )
            for clause in clauses
        ]
        return [scored for scored in scored_clauses if scored[0] > 0]

    def measure(self, texts: list[bytes]) -> dict[str, Sequence]:
        matches = [self.clauses(text.decode(errors="replace")) for text in texts]
        weights = np.array(
            [sum(weight for weight, _ in clauses) for clauses in matches], float
        )
        n_words = np.array(
            [
                len(text.split()) if clauses else 0
                for text, clauses in zip(texts, matches)
            ]
        )
        densities = 100 * weights / (n_words + SHORT_TEXT_WORDS)
        return {
            "score": _sigmoid(
                (_build_features(weights, densities) * self.coefficients).sum(axis=1)
            ),
            "clause_weight": weights,
            "clause_density": densities,
            "n_clauses": [len(clauses) for clauses in matches],
            "worst_clause": [
                max(clauses)[1] if clauses else None for clauses in matches
            ],
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document for toxicity.

    Rows are scored independently, so duplicates get the same score and empty input gives empty output. Null and empty
    texts get the same score as any text with no matched clauses.

    Returns:
        The documents with ``score`` from 0 to 1 and metrics for the matched clauses: ``n_clauses`` (count),
        ``clause_weight`` (total weight), ``clause_density`` (weight per hundred words) and ``worst_clause`` (the
        highest-weighted clause).
    """
    schema = "score double, clause_weight double, clause_density double, n_clauses long, worst_clause string"
    return with_text_metrics(docs, model.measure, schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label (0 or 1) in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` documents are sampled by ID hash. Null labels and IDs are ignored. Texts are deduplicated
    and count as toxic if any of their labels is positive. With no examples, the model keeps its defaults.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    examples = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(bounded_sample(valid_labels, F.xxhash64("doc_id"), max_examples)),
        "doc_id",
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with workspace(docs.sparkSession) as stage:
        examples = stage(examples.groupBy("text").agg(F.max("toxic").alias("toxic")))
        stems = _learn_stems(examples)
        scored = score_toxicity(examples, ToxicityModel(stems)).select(
            "clause_weight", "clause_density", "toxic"
        )
        weights, densities, targets = (
            np.array(sorted(scored.collect()), float).reshape(-1, 3).T
        )
    return ToxicityModel(
        stems, _calibrate(_build_features(weights, densities), targets)
    )


def _normalise_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _extract_stems(text: bytes) -> dict[str, int]:
    """Count distinct words per stem, capped so that no single text can get a stem selected."""
    words = (
        set(TOKEN_PATTERN.findall(_normalise_text(text.decode(errors="replace"))))
        - KNOWN_WORDS.keys()
    )
    form_counts = Counter(
        word[:length] for length in STEM_LENGTHS for word in words if len(word) > length
    )
    return {
        stem: min(count, MAX_FORMS_PER_TEXT) for stem, count in form_counts.items()
    } | {f"{word} ": 1 for word in words}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "stem": pa.string(),
            "forms": pa.int64(),
            "toxic_forms": pa.int64(),
            "toxic_texts": pa.int64(),
        }
    )
    for batch in batches:
        form_counts, toxic_form_counts, toxic_text_counts = counters = (
            Counter(),
            Counter(),
            Counter(),
        )
        for stems, is_toxic in zip(
            map(_extract_stems, batch["text"].to_pylist()), batch["toxic"].to_pylist()
        ):
            form_counts.update(stems)
            if is_toxic:
                toxic_form_counts.update(stems)
                toxic_text_counts.update(stems.keys())
        yield pa.record_batch(
            [
                list(form_counts),
                *(
                    [counter.get(stem, 0) for stem in form_counts]
                    for counter in counters
                ),
            ],
            schema,
        )


def _find_candidate_stems(examples: DataFrame) -> dict[str, int]:
    """Return stems found mostly in toxic texts, most frequent first, mapped to their counts in clean texts."""
    counts = examples.mapInArrow(
        _count_stems, "stem string, forms long, toxic_forms long, toxic_texts long"
    )
    counts = counts.groupBy("stem").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
    candidates = counts.filter(
        (F.col("toxic_texts") > 1)
        & (F.col("toxic_forms") >= MIN_PRECISION * F.col("forms"))
    )
    ranked = sorted(
        candidates.collect(),
        key=lambda row: (row.toxic_forms, -row.forms, row.stem),
        reverse=True,
    )
    return {row.stem: row.forms - row.toxic_forms for row in ranked}


def _learn_stems(examples: DataFrame) -> list[str]:
    """Greedily select the stems that best predict toxicity.

    A stem's gain is the log-likelihood ratio of its toxic share against the base rate of toxic text. A text is
    down-weighted each time it is covered. Prefixes and extensions of a selected stem are no longer eligible.
    """
    candidates = _find_candidate_stems(examples)
    if not candidates:
        return []
    vocabulary = list(candidates)
    stem_ids = {stem: index for index, stem in enumerate(candidates)}

    def encode_stem_counts(texts: list[bytes]) -> dict[str, list[bytes]]:
        """Encode each text's candidate stem counts sparsely, so row size does not grow with the vocabulary."""
        stem_counts = (
            [
                (stem_ids[stem], n)
                for stem, n in _extract_stems(text).items()
                if stem in stem_ids
            ]
            for text in texts
        )
        return {
            "forms": [
                np.array(pairs, STEM_COUNT_DTYPE).tobytes() for pairs in stem_counts
            ]
        }

    toxic_examples = with_text_metrics(
        score_toxicity(examples.filter("toxic"), ToxicityModel()),
        encode_stem_counts,
        "forms binary",
    )
    encoded, sizes, is_covered = zip(
        *toxic_examples.select(
            "forms", F.length("text"), F.col("clause_weight") >= 1
        ).collect()
    )
    stem_counts = np.frombuffer(b"".join(encoded), STEM_COUNT_DTYPE)
    stems_per_text = [len(row) // STEM_COUNT_DTYPE.itemsize for row in encoded]
    weights = np.where(is_covered, EXPLAINED, 1.0)
    clean_hits = np.array(list(candidates.values()))
    clean_size = (
        examples.filter("NOT toxic").agg(F.sum(F.length("text"))).first()[0] or 1
    )
    stems = []
    is_eligible = np.ones(len(candidates), bool)
    while True:
        toxic_hits = np.bincount(
            stem_counts["stem"],
            np.repeat(weights, stems_per_text) * stem_counts["forms"],
            len(candidates),
        )
        toxic_size = weights @ sizes
        base_rate = toxic_size / (toxic_size + clean_size)
        precision = toxic_hits / (toxic_hits + clean_hits)
        gains = toxic_hits * np.log(precision / base_rate) + clean_hits * np.log(
            np.maximum(1 - precision, 1e-9) / (1 - base_rate)
        )
        gains *= (precision > base_rate) & is_eligible
        if gains[best_id := gains.argmax()] < MIN_GAIN:
            return stems
        stems.append(best_stem := vocabulary[best_id])
        is_eligible &= [
            not (stem.startswith(best_stem) or best_stem.startswith(stem))
            for stem in candidates
        ]
        weights[
            np.searchsorted(
                offsets(stems_per_text),
                np.flatnonzero(stem_counts["stem"] == best_id),
                side="right",
            )
            - 1
        ] *= EXPLAINED


def _build_features(weights: np.ndarray, densities: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(densities)], axis=1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation towards the prior, using Newton steps of bounded size."""
    coefficients = np.array(PRIOR)
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - targets) + PRIOR_STRENGTH * (
            coefficients - PRIOR
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(PRIOR))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients
