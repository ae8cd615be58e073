"""Document quality classifier based on a Bradley-Terry ranking model.

Each document has a *strength* that is linear in its text features, and the odds that one document
is preferred to another are the exponential of their difference in strength. Every document labelled
good is preferred to every one labelled bad, so the weights are fitted with a logistic loss on
pairwise feature differences. A ranking has no intercept, so the decision threshold is set afterwards
to a quantile of the strengths across the whole corpus.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, as_column
from kerbpin.lineage import checkpoint_with_metrics, staged
from kerbpin.llm.batches import bounds_of, apply_text_udf
from kerbpin.llm.fitting import bounded_sample, fit_logistic
from kerbpin.operators.shuffles import HotKeys, salted_join

PASS_THRESHOLD = 0.3

# Uppercase letters, digits, punctuation, exclamation and question marks, and symbols rare in prose.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}~^\\",
)
_BYTE_CLASSES = [list(chars.encode()) for chars in _CHARACTER_CLASSES]
_N_FEATURES = 11 + len(_BYTE_CLASSES)
_RIDGE_PER_PAIR = 1e-4
_BIN_WIDTH = 1 / 64
_MAX_ABS_BIN = 1 << 14


def text_features(text: ColumnOrName) -> Column:
    """Compute length, character-class and repetition features of the full text; all 0 if null or blank."""

    def featurise_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_features, texts.cast(pa.large_binary()).to_pylist()),
            pa.list_(pa.float32()),
        )

    return apply_text_udf(featurise_batch, "array<float>", text)


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Return whether a document is in the deterministic 20% holdout set. Null ids are never held out."""
    return F.coalesce(F.crc32(as_column(doc_id).cast("string")) % 5 == 0, F.lit(False))


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with feature ``weights`` and ``cut``, the minimum strength needed to pass."""

    weights: tuple[float, ...]
    cut: float

    @classmethod
    def fit(
        cls,
        doc_features: DataFrame,
        labels: DataFrame,
        reject_share: float | None = None,
        sample_rows: int = 20_000,
        n_pairs: int = 100_000,
    ) -> "QualityRanker":
        """Fit a ranker on the ``doc_id`` and ``features`` of a corpus and the ``quality`` in ``labels``.

        The weights are fitted on ``n_pairs`` random pairs drawn from at most ``sample_rows`` documents
        per label. The threshold is the ``reject_share`` quantile over all documents, defaulting to the
        quantile that maximises training accuracy. Held-out labels are never used.

        Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. If either
        class is empty, no model can be trained: every document then scores 0.5 and is kept.
        """
        train_labels = labels.filter(
            F.isnotnull("doc_id") & ~is_held_out("doc_id") & F.col("quality").isin(0, 1)
        )
        mean_labels = train_labels.groupBy("doc_id").agg(
            F.avg("quality").alias("label")
        )
        joined = salted_join(
            doc_features.select("doc_id", "features"),
            mean_labels,
            "left",
            HotKeys(doc_features, ["doc_id"]),
        )
        joined, label_counts = checkpoint_with_metrics(
            joined,
            good=F.count_if(F.col("label") == 1),
            bad=F.count_if(F.col("label") == 0),
        )
        if not (label_counts["good"] and label_counts["bad"]):
            return cls((0.0,) * _N_FEATURES, _log_odds(PASS_THRESHOLD))

        def sample_features(label: int, n_rows: int) -> np.ndarray:
            labelled = joined.filter(F.col("label") == label)
            sample = bounded_sample(
                labelled, n_rows, sample_rows, F.struct("doc_id", "features")
            )
            return (
                sample["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, _N_FEATURES)
                .astype(float)
            )

        ranker = cls(
            _fit_bradley_terry(
                sample_features(1, label_counts["good"]),
                sample_features(0, label_counts["bad"]),
                n_pairs,
            ),
            0.0,
        )
        histogram = _Histogram.of(joined, ranker.strength("features"))
        share = (
            histogram.share_that_fits_the_labels()
            if reject_share is None
            else reject_share
        )
        return replace(ranker, cut=histogram.quantile(share))

    def strength(self, features: ColumnOrName) -> Column:
        """Compute a document's Bradley-Terry strength from its ``features``."""
        return sum(
            as_column(features)[index] * weight
            for index, weight in enumerate(self.weights)
        )

    def score(self, features: ColumnOrName) -> Column:
        """Convert the strength to a score between 0 and 1, with ``cut`` mapped to ``PASS_THRESHOLD``."""
        return 1 / (
            1 + F.exp(self.cut - _log_odds(PASS_THRESHOLD) - self.strength(features))
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 to keep, else 0) per row of ``docs``.

    Scores depend only on ``text``, so identical texts score the same regardless of id. Null text is
    treated as empty. See ``QualityRanker.fit`` for how invalid labels are handled.
    """
    doc_features = _featurise_documents(docs)
    score = QualityRanker.fit(doc_features, labels, reject_share).score("features")
    scored = doc_features.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= PASS_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``score_quality``. Reads the texts twice to avoid shuffling them."""
    ranker = QualityRanker.fit(_featurise_documents(docs), labels, reject_share)
    return docs.filter(ranker.score(text_features("text")) >= PASS_THRESHOLD)


def _featurise_documents(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", text_features("text").alias("features")))


def _extract_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * _N_FEATURES
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words, n_bytes = len(words), int(lengths.sum())
    word_counts = Counter(words)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    sizes = [n_words, n_bytes / n_words, n_words / len(lines)]
    ratios = [
        1 / n_words,
        np.count_nonzero(lengths <= 3) / n_words,
        1 - len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        *(byte_counts[byte_class].sum() / n_bytes for byte_class in _BYTE_CLASSES),
    ]
    return [*map(math.log, sizes), *map(math.sqrt, ratios)]


def _fit_bradley_terry(
    preferred: np.ndarray, rejected: np.ndarray, n_pairs: int
) -> tuple[float, ...]:
    rng = np.random.default_rng(0)
    differences = rng.choice(preferred, n_pairs) - rng.choice(rejected, n_pairs)
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 0.01
    ones = np.ones(n_pairs)
    weights = fit_logistic(
        differences / scale,
        ones,
        ones,
        np.zeros(_N_FEATURES),
        _RIDGE_PER_PAIR * n_pairs,
    )
    return tuple((weights / scale).tolist())


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class _Histogram:
    """Candidate thresholds (``cuts``) between non-empty strength bins, with cumulative counts below each."""

    cuts: np.ndarray
    docs: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, strength: Column) -> "_Histogram":
        """Build a histogram of all rows in ``df``, clamping ``strength`` to a fixed range of bins."""
        bin_index = F.greatest(
            F.least(F.floor(strength / _BIN_WIDTH), F.lit(_MAX_ABS_BIN)),
            F.lit(-_MAX_ABS_BIN),
        )
        counts = df.groupBy(bin_index).agg(
            F.count("*"), *(F.count_if(F.col("label") == label) for label in (1, 0))
        )
        bins, *counts = np.array(sorted(counts.collect())).T
        thresholds = (
            np.concatenate(
                [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
            )
            * _BIN_WIDTH
        )
        return cls(thresholds, *map(bounds_of, counts))

    def quantile(self, share: float) -> float:
        """Return the threshold for which the fraction of documents below it is closest to ``share``."""
        return float(self.cuts[np.abs(self.docs - share * self.docs[-1]).argmin()])

    def share_that_fits_the_labels(self) -> float:
        """Return the rejection rate with the fewest misclassifications. Ties use the middle threshold."""
        errors = self.good + self.bad[-1] - self.bad
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (self.cuts[best_indices[0]] + self.cuts[best_indices[-1]]) / 2
        return (
            self.docs[best_indices[np.abs(self.cuts[best_indices] - midpoint).argmin()]]
            / self.docs[-1]
        )
