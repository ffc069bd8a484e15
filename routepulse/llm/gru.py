"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays keep the window (batch) axis last and stack the two directions, so each time step takes only
a few operations on long contiguous rows.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]
"""Maps the gradient of the logits to the gradients of the weights and inputs."""


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights. Per direction, matrix rows are ordered update, reset, candidate."""
    output = rng.normal(0, 1, 2 * hidden_size)
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        # Start from the output weights so attention favours positions that increase the logit.
        "attention": output,
        "output": output,
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Run the forward pass and return one logit per window, along with the backward function.

    `inputs` has shape (position, window, feature). Attention is restricted to positions where
    `mask` is true, and each window must have at least one such position.
    """
    seq_len, num_windows, _ = inputs.shape
    hidden = weights["recurrent"].shape[2]
    gate_rows = np.s_[:, : 2 * hidden]
    candidate_rows = np.s_[:, 2 * hidden :]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden, num_windows), inputs.dtype)
    cache = []
    for step in range(seq_len):
        x_proj = weights["input"] @ bidir_inputs[step].mT + weights["bias"]
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[gate_rows] + h_proj[gate_rows])
        candidate = np.tanh(
            x_proj[candidate_rows] + gates[:, hidden:] * h_proj[candidate_rows]
        )
        states[step + 1] = states[step] + gates[:, :hidden] * (candidate - states[step])
        cache.append(
            (gates[:, :hidden], gates[:, hidden:], candidate, h_proj[candidate_rows])
        )

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ outputs
    logits = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_attn_scores = d_values * (values - logits)
        d_outputs = weights["output"][:, None] * d_values[:, None]
        d_outputs += weights["attention"][:, None] * d_attn_scores[:, None]
        d_states = np.stack([d_outputs[:, :hidden], d_outputs[::-1, hidden:]], axis=1)

        d_x_proj = np.empty((seq_len, 2, 3 * hidden, num_windows), inputs.dtype)
        d_h_proj = np.empty_like(d_x_proj)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(seq_len)):
            update, reset, candidate, candidate_h_proj = cache[step]
            d_state += d_states[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_x_proj[step])
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1, out=d_h_proj[step]
            )
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj[step]

        gradients = {
            "input": (d_x_proj @ bidir_inputs).sum(axis=0),
            "recurrent": (d_h_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tw,thw->h", d_attn_scores, outputs),
            "output": np.einsum("tw,thw->h", d_values, outputs),
        }
        d_bidir_inputs = d_x_proj.mT @ weights["input"]
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return logits, backward


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            self._weights[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
