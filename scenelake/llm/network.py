"""A two-layer neural network for binary classification, calibrated with temperature scaling.

The calibration follows Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_CALIBRATE_ONE_IN = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 241)
# Floor on the standard deviation, so that standardisation does not over-amplify near-constant features.
_MIN_STD = 1e-2


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        hidden = (
            features - self.centre
        ) / self.spread @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, steps: int = 3000
) -> Network:
    """Train on 80% of the examples and calibrate on the held-out 20%. With no examples, every probability is 0.5."""
    is_holdout = np.arange(labels.size) % _CALIBRATE_ONE_IN == _CALIBRATE_ONE_IN - 1
    network = _train(features[~is_holdout], labels[~is_holdout], hidden_units, steps)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises the negative log-likelihood. Return 1 if there are no labels."""
    if not labels.size:
        return 1.0
    # Label smoothing keeps the temperature from collapsing when every example is classified correctly.
    targets = (labels * labels.size + 1) / (labels.size + 2)
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int
) -> Network:
    """Minimise the cross-entropy loss using Adam with decoupled weight decay (AdamW)."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
    hidden_bias = np.zeros(hidden_units)
    output_weights = np.zeros(hidden_units)
    output_bias = np.zeros(1)
    parameters = hidden_weights, hidden_bias, output_weights, output_bias
    if not labels.size:
        return Network(np.zeros(n_features), np.ones(n_features), *parameters)

    # Upcast to float64 only one column or batch at a time.
    mean = features.mean(axis=0, dtype=float)
    std = np.maximum([column.std(dtype=float) for column in features.T], _MIN_STD)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(labels.size, size=_BATCH_SIZE)
        inputs = (features[batch_indices] - mean) / std
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        output_grad = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            output_grad @ hidden,
            output_grad.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= step_size * (
                first_moment / (np.sqrt(second_moment) + 1e-8)
                + _WEIGHT_DECAY * parameter
            )
    return Network(mean, std, *parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
