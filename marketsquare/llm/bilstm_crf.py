"""A small BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

The model runs on every character of a corpus, so it is optimised for speed: the gates are hard sigmoids and the
cell state is clipped to [-1, 1], which avoids exponentials. Arrays have shape (time, features, batch).
Tag 0 must be the background tag.
"""

from typing import NamedTuple

import numpy as np

from marketsquare.llm.packed import is_run_start


class BiLstmCrfParams(NamedTuple):
    """Model weights, or their gradients with the same shapes.

    For each direction, ``gates`` maps (embedding, 1, previous hidden state) to the input, forget and output gates
    and the cell candidate, and ``output`` maps (1, hidden state) to emission scores. ``transitions[a, b]`` is the
    score of a transition from tag a to tag b.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


def init_network(
    token_classes: np.ndarray,
    num_tags: int,
    hidden_size: int,
    rng: np.random.Generator,
    embed_dim: int = 7,
) -> BiLstmCrfParams:
    """Initialise random weights. Tokens in a class get similar embeddings, so the model generalises to unseen ones."""
    embedding = rng.normal(
        rng.normal(0, 0.7, (embed_dim, token_classes.max() + 1))[:, token_classes], 0.02
    )
    gates = rng.normal(0, 0.06, (2, 4 * hidden_size, embed_dim + 1 + hidden_size))
    gates[:, 3 * hidden_size :] *= 4
    gates[:, :, embed_dim] = np.repeat([0.3, 0.8, 0.7, 0], hidden_size)
    weights = (
        embedding,
        gates,
        rng.normal(0, 0.3, (2, num_tags, 1 + hidden_size)),
        np.zeros((num_tags, num_tags)),
    )
    return BiLstmCrfParams(*(array.astype(np.float32) for array in weights))


def compute_emissions(params: BiLstmCrfParams, tokens: np.ndarray) -> np.ndarray:
    """Compute the emission score of each tag at each position for a batch of equal-length sequences."""
    return _scores(params, _run_bilstm(params, tokens))


def _run_bilstm(
    params: BiLstmCrfParams, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run both directions and return the per-step inputs. Each hidden state is stored in the next step's input."""
    (seq_len, batch_size), embed_dim, hidden_size = (
        tokens.shape,
        len(params.embedding),
        params.gates.shape[1] // 4,
    )
    inputs = np.zeros(
        (seq_len + 1, 2, embed_dim + 1 + hidden_size, batch_size), params.gates.dtype
    )
    for feature, values in enumerate(params.embedding):
        inputs[:-1, 0, feature] = inputs[-2::-1, 1, feature] = values.take(tokens)
    inputs[:, :, embed_dim] = 1
    clip_max = np.ones((2, 4, hidden_size, batch_size), inputs.dtype)
    clip_min = clip_max * np.array([0, 0, 0, -1], inputs.dtype)[:, None, None]
    cell = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    for step in range(seq_len):
        gates = (params.gates @ inputs[step]).reshape(clip_max.shape)
        np.maximum(np.minimum(gates, clip_max, out=gates), clip_min, out=gates)
        prev_cell, cell = cell, gates[:, 0] * gates[:, 3]
        cell += gates[:, 1] * prev_cell
        np.maximum(np.minimum(cell, clip_max[:, 3], out=cell), clip_min[:, 3], out=cell)
        np.multiply(gates[:, 2], cell, out=inputs[step + 1, :, embed_dim + 1 :])
        if cache is not None:
            cache.append(
                (gates, prev_cell, cell, (gates > clip_min) & (gates < clip_max))
            )
    return inputs


def _scores(params: BiLstmCrfParams, inputs: np.ndarray) -> np.ndarray:
    outputs = inputs[1:, :, len(params.embedding) :]
    scores = params.output[0] @ outputs[:, 0]
    scores += params.output[1] @ outputs[::-1, 1]
    return scores


def loss_and_gradient(
    params: BiLstmCrfParams, tokens: np.ndarray, tags: np.ndarray
) -> tuple[float, BiLstmCrfParams]:
    """Return the loss and gradients: CRF negative log-likelihood plus cross-entropy, which sharpens the emissions."""
    cache, embed_dim = [], len(params.embedding)
    inputs = _run_bilstm(params, tokens, cache)
    loss, d_scores, d_transitions = _crf_loss(
        _scores(params, inputs), params.transitions, tags
    )

    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(inputs.dtype)
    d_outputs = params.output.mT[:, 1:] @ d_scores
    d_gates = np.empty((len(cache), *cache[0][0].shape), inputs.dtype)
    d_inputs = np.zeros_like(inputs)
    d_gates_flat = d_gates.reshape(len(cache), 2, -1, tokens.shape[1])
    d_cell = 0
    for step, (gates, prev_cell, cell, unsaturated) in reversed(list(enumerate(cache))):
        d_hidden = d_outputs[step] + d_inputs[step + 1, :, embed_dim + 1 :]
        d_cell = (d_cell + d_hidden * gates[:, 2]) * (np.abs(cell) < 1)
        factors = (
            (d_cell, gates[:, 3]),
            (d_cell, prev_cell),
            (d_hidden, cell),
            (d_cell, gates[:, 0]),
        )
        for gate, pair in enumerate(factors):
            np.multiply(*pair, out=d_gates[step, :, gate])
        d_gates[step] *= unsaturated
        np.matmul(params.gates.mT, d_gates_flat[step], out=d_inputs[step])
        d_cell = d_cell * gates[:, 1]

    d_embedded = d_inputs[:-1, 0, :embed_dim] + d_inputs[-2::-1, 1, :embed_dim]
    vocab_size = params.embedding.shape[1]
    return loss, BiLstmCrfParams(
        np.array(
            [
                np.bincount(tokens.ravel(), d_embedded[:, feature].ravel(), vocab_size)
                for feature in range(embed_dim)
            ]
        ),
        (d_gates_flat @ inputs[:-1].mT).sum(axis=0),
        (d_scores @ inputs[1:, :, embed_dim:].mT).sum(axis=0),
        d_transitions,
    )


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its gradients for scores and transitions with the scaled forward-backward algorithm."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_trans.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0, out=scales[step])
    weighted_backward = exp_scores / scales[:, None]
    for step in range(len(exp_scores) - 1, 0, -1):
        weighted_backward[step] *= backward[step]
        np.matmul(exp_trans, weighted_backward[step], out=backward[step - 1])

    one_hot = tags[:, None] == np.arange(len(exp_trans))[:, None]
    observed_counts = np.bincount(
        (tags[:-1] * len(exp_trans) + tags[1:]).ravel(), minlength=exp_trans.size
    ).reshape(exp_trans.shape)
    sum_exp = exp_scores.sum(axis=1, keepdims=True)
    loss = (
        np.log(scales).sum()
        + np.log(sum_exp).sum()
        - 2 * scores[one_hot].sum()
        - (transitions * observed_counts).sum()
    )
    expected_counts = (forward[:-1] @ weighted_backward[1:].mT).sum(axis=0) * exp_trans
    return (
        loss,
        forward * backward + exp_scores / sum_exp - 2 * one_hot,
        expected_counts - observed_counts,
    )


def fit(
    params: BiLstmCrfParams,
    tokens: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 32,
) -> None:
    """Train in place with Adam. Gradients are scaled to unit norm, and the learning rate decays to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in params] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_idx = rng.integers(tokens.shape[1], size=batch_size)
        _, grads = loss_and_gradient(params, tokens[:, batch_idx], tags[:, batch_idx])
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads)) + 1e-12
        lr_scale = (
            min(1.0, 2 * (1 - step / num_steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        # Hidden states are bounded to [-1, 1], so the output weights must grow large and get a higher learning rate.
        for weights, grad, m, v, lr in zip(
            params, grads, first_moments, second_moments, (0.02, 0.01, 0.1, 0.03)
        ):
            m += 0.1 * (grad / grad_norm - m)
            v += 0.01 * ((grad / grad_norm) ** 2 - v)
            weights -= lr * lr_scale * m / (np.sqrt(v) + 1e-4)


def compute_background_margins(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum transition score advantage over the background tag, across all neighbouring tags.

    Wherever the background emission score exceeds every other tag's by more than its margin, the Viterbi path is
    guaranteed to use the background tag.
    """
    incoming_gain = transitions - transitions[:, :1]
    outgoing_gain = transitions - transitions[:1]
    return incoming_gain.max(axis=0) + outgoing_gain.max(axis=1)


def viterbi_decode(
    transitions: np.ndarray, scores: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of runs, each bounded by background tags. ``run_ids`` labels the rows of ``scores``."""
    starts = np.flatnonzero(is_run_start(run_ids))
    lengths = np.diff(starts, append=len(run_ids))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    path_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    path_scores[starts] += transitions[0]
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        candidate_scores = path_scores[positions - 1, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        path_scores[positions] += candidate_scores.max(axis=1)
    tags = np.zeros(len(run_ids), np.int8)
    ends = starts + lengths - 1
    tags[ends] = (path_scores[ends] + transitions[:, 0]).argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
