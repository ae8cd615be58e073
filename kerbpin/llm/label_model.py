"""Weak supervision from labeler votes, without ground-truth labels (Dawid and Skene, 1979).

Expectation-maximisation (EM) alternates between estimating each candidate's probability of being
positive and each labeler's confusion matrix. The final probabilities are used as soft labels to
train a classifier on the votes and additional features (``traits``).
"""

from dataclasses import dataclass

import numpy as np

from kerbpin.llm.fitting import fit_logistic, sigmoid

# Priors: their strength as a pseudo-count of candidates, the class balance (negative, positive),
# and the vote probabilities for each class (against, abstain, in favour).
_PRIOR_CANDIDATES = 20
_PRIOR_SHARES = np.array([0.7, 0.3])
_PRIOR_VOTES = np.array([[0.30, 0.65, 0.05], [0.05, 0.35, 0.60]])

# Counts are rescaled to this effective sample size. The priors and the ridge penalty thus keep their
# relative strength as the corpus grows, and the fit depends only on its proportions.
_CORPUS_CANDIDATES = 200
_RIDGE = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Class balance (``shares``) and confusion matrices (``behaviour[true_label, labeler, vote + 1]``)."""

    shares: np.ndarray
    behaviour: np.ndarray

    @classmethod
    def prior(cls, num_labelers: int) -> "LabelModel":
        """Return a model initialised from the priors."""
        return cls(
            _PRIOR_SHARES, np.repeat(_PRIOR_VOTES[:, None], num_labelers, axis=1)
        )

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM to rows of ``votes`` (-1, 0 or 1 per labeler), weighted by ``counts``.

        Iterates until the weights converge, which they do because each iteration increases a bounded posterior.
        """
        model = cls.prior(votes.shape[1])
        counts = _rescale_counts(counts)
        while True:
            positive_probs = model.soft_labels(votes)
            expected_counts = counts * np.stack([1 - positive_probs, positive_probs])
            class_counts = (
                expected_counts.sum(axis=1) + _PRIOR_CANDIDATES * _PRIOR_SHARES
            )
            vote_counts = (
                np.einsum("tc,clv->tlv", expected_counts, _one_hot(votes))
                + _PRIOR_CANDIDATES * _PRIOR_VOTES[:, None]
            )
            previous = model
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            if np.allclose(previous.weights(), model.weights(), rtol=0, atol=1e-6):
                return model

    def reliabilities(self) -> np.ndarray:
        """Return each labeler's estimated accuracy, excluding abstentions."""
        joint = self.shares[:, None, None] * self.behaviour
        correct = joint[0, :, 0] + joint[1, :, 2]
        incorrect = joint[0, :, 2] + joint[1, :, 0]
        return correct / (correct + incorrect)

    def weights(self) -> np.ndarray:
        """Return the positive-class log-odds coefficients for the columns of ``_build_design_matrix``."""
        log_likelihood_ratios = np.log(self.behaviour[1] / self.behaviour[0])
        return np.append(np.log(self.shares[1] / self.shares[0]), log_likelihood_ratios)

    def soft_labels(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is positive.

        Unambiguous cases are clamped to keep the classes identifiable: a candidate with no positive
        votes gets 0, and one with at least two positive votes and no negative votes gets 1.

        A candidate with one positive vote and at most one negative vote is scored by the prior model.
        Such candidates fit either class, so a learned label would only reinforce itself.
        """
        num_positive = np.sum(votes > 0, axis=1)
        num_negative = np.sum(votes < 0, axis=1)
        prior_probs, fitted_probs = (
            sigmoid(_build_design_matrix(votes) @ model.weights())
            for model in (self.prior(votes.shape[1]), self)
        )
        conditions = [
            num_positive == 0,
            (num_positive >= 2) & (num_negative == 0),
            (num_positive == 1) & (num_negative <= 1),
        ]
        return np.select(conditions, [0.0, 1.0, prior_probs], fitted_probs)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on votes and traits, with the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, traits: np.ndarray, counts: np.ndarray
    ) -> "SpanClassifier":
        """Train on the soft labels. Regularisation keeps rare combinations close to the label model."""
        model = LabelModel.fit(votes, counts)
        prior = np.append(model.weights(), np.zeros(traits.shape[1]))
        features = np.hstack([_build_design_matrix(votes), traits])
        return cls(
            model,
            fit_logistic(
                features,
                model.soft_labels(votes),
                _rescale_counts(counts),
                prior,
                _RIDGE,
            ),
        )

    def accepts(self, votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
        """Predict whether each candidate is positive.

        The regression applies only when positive votes are tied or outnumbered. A positive majority
        is always accepted, so rare true positives are not lost among similar, more common negatives.
        """
        predicted_positive = (
            np.hstack([_build_design_matrix(votes), traits]) @ self.weights > 0
        )
        return (votes.sum(axis=1) > 0) | (
            np.any(votes > 0, axis=1) & predicted_positive
        )


def _rescale_counts(counts: np.ndarray) -> np.ndarray:
    return counts / max(counts.sum(), 1) * _CORPUS_CANDIDATES


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return np.eye(3)[votes + 1]


def _build_design_matrix(votes: np.ndarray) -> np.ndarray:
    """Return an intercept column followed by each labeler's one-hot encoded vote."""
    return np.hstack(
        [
            np.ones((len(votes), 1)),
            _one_hot(votes).reshape(len(votes), 3 * votes.shape[1]),
        ]
    )
