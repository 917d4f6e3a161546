"""Skip-chain conditional random field (Sutton and McCallum, 2004), with inference by loopy belief propagation.

Skip edges connect every mention of a token to its anchor: the mention most likely to have a label based on the chain
edges alone. All skip edges share one potential table, and they form cycles wherever adjacent tokens repeat together.
Sum-product messages are passed in both directions along both edge types until convergence.

Repeated mentions are not independent evidence, so an anchor weights the message from each of its n other mentions by
1 / n, as in fractional belief propagation (Wiegerinck and Heskes, 2002). No number of mentions without context can
then outweigh a contextual cue or substitute for a missing one. With two mentions, this reduces to standard sum-product.
"""

from collections.abc import Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farflung.llm.descent import minimise
from farflung.llm.tokens import concat_ranges, find_run_starts

UNLABELED = -1

# A message has converged when its log-odds change by less than this. Training steps tolerate less precise beliefs.
_CONVERGENCE_TOLERANCE = 0.01
_TRAINING_TOLERANCE = 0.3
# Messages that keep changing are increasingly damped, which guarantees convergence on cycles.
_UNDAMPED_UPDATES = 6
_DAMPING = np.float32(0.97)
_MAX_LOG_ODDS = 60
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_L2 = 0.1
# Prior log-potential for matching labels on a skip edge. The training data can override it.
_AGREEMENT = 12
_NEGLIGIBLE = 1e-4
_PROBABILITY_FLOOR = np.float32(1e-12)


class TokenGraph(NamedTuple):
    """The tokens of a batch of texts. Per edge type, a token has at most one outgoing and one incoming edge."""

    features: np.ndarray  # 64-bit feature hashes, shape (n_templates, n_tokens)
    observed: np.ndarray  # each token's observed label, or UNLABELED
    edges: tuple[
        tuple[np.ndarray, np.ndarray], ...
    ]  # (sources, targets) per edge type, sorted by source
    shared: np.ndarray | None = (
        None  # grouping key; skip edges connect mentions with the same key
    )


class CrfModel(NamedTuple):
    """Log-potentials: unary for each known feature and label, and pairwise for each edge type and label pair."""

    features: np.ndarray
    unary: np.ndarray  # the last row is all zeros and is used for unknown features
    pairwise: np.ndarray
    skip: np.ndarray | None = None  # indexed by (anchor label, mention label)


def marginals(model: CrfModel, graph: TokenGraph) -> np.ndarray:
    """Return the marginal label probabilities, with shape (n_tokens, n_labels)."""
    return _BeliefPropagation(
        model, _feature_rows(model.features, graph), graph, _CONVERGENCE_TOLERANCE
    ).beliefs()


def fit(
    batches: Sequence[tuple[TokenGraph, np.ndarray]],
    n_labels: int,
    features: np.ndarray,
) -> CrfModel:
    """Fit a model over ``features`` by maximising the label likelihood, cycling through one batch per step."""
    n_unary = len(features) + 1
    n_edge_types = len(batches[0][0].edges) + 1
    batch_iter = cycle(
        [(graph, _feature_rows(features, graph), labels) for graph, labels in batches]
    )

    def unpack(weights: np.ndarray) -> CrfModel:
        tables = weights[n_unary:].reshape(n_edge_types, n_labels, n_labels)
        return CrfModel(features, weights[:n_unary], tables[:-1], tables[-1])

    def gradient(weights: np.ndarray) -> np.ndarray:
        return _gradient(unpack(weights), *next(batch_iter)) + _L2 / len(batches) * (
            weights - prior
        )

    prior = np.zeros((n_unary + n_edge_types * n_labels, n_labels), np.float32)
    prior[-n_labels:] = _AGREEMENT * np.eye(n_labels)
    return unpack(minimise(gradient, prior, _TRAINING_STEPS, _LEARNING_RATE))


def _gradient(
    model: CrfModel, graph: TokenGraph, rows: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return expected minus observed counts of features, then of label pairs. Beliefs approximate the marginals."""
    propagation = _BeliefPropagation(model, rows, graph, _TRAINING_TOLERANCE)
    one_hot = np.eye(model.unary.shape[1], dtype=np.float32)[labels]
    errors = propagation.beliefs() - one_hot
    error_tokens = np.flatnonzero(_row_sums(np.abs(errors)) > _NEGLIGIBLE)
    unary_grad = np.zeros_like(model.unary)
    active_features = rows[:, error_tokens].ravel().astype(np.int64)
    for label, error in enumerate(errors[error_tokens].T):
        unary_grad[:-1, label] = np.bincount(
            active_features, np.tile(error, len(rows)), len(unary_grad)
        )[:-1]
    pairwise_grads = (
        edges.expected_pairs(propagation.odds) - edges.pairs_of(one_hot)
        for edges in propagation.edges
    )
    return np.concatenate([unary_grad, *pairwise_grads])


def _feature_rows(vocabulary: np.ndarray, graph: TokenGraph) -> np.ndarray:
    rows = pc.index_in(graph.features.ravel(), pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    return rows.to_numpy().reshape(graph.features.shape)


class _Edges:
    """Edges that share a potential table, with the latest message received at each endpoint in log-odds.

    A token is the target of at most one edge. A source with n edges weights each incoming message by 1 / n.
    """

    def __init__(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        table: np.ndarray,
        tolerance: float,
    ):
        self._ends = (sources, targets)
        self._settled = tolerance
        self._by_target = np.argsort(targets, kind="stable")
        self._sorted_ends = sources, targets[self._by_target]
        out_degrees = np.diff(find_run_starts(sources), append=len(sources))
        self._shares = np.repeat(1 / out_degrees, out_degrees).astype(np.float32)[
            :, None
        ]
        self._potential = np.exp(table - table.max()) + _PROBABILITY_FLOOR
        self._received = np.zeros((2, len(sources), len(table)), np.float32)
        self._changes = np.zeros((2, len(sources)), np.int16)

    def send(self, sender: int, tokens: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        """Send messages from ``tokens`` as sources (0) or targets (1). Return the tokens whose beliefs changed."""
        receiver = 1 - sender
        starts, ends = (
            np.searchsorted(self._sorted_ends[sender], tokens, side)
            for side in ("left", "right")
        )
        active = concat_ranges(starts, ends - starts)
        if not len(active):
            return active
        active = np.sort(self._by_target[active]) if sender else active
        message = np.log(
            self._cavity(sender, active, log_odds)
            @ (self._potential.T if sender else self._potential)
        )
        message = (message - message[:, :1]) * (self._shares[active] if sender else 1)
        damping = _DAMPING ** np.maximum(
            self._changes[receiver, active] - _UNDAMPED_UPDATES, 0
        )
        delta = (message - self._received[receiver].take(active, axis=0)) * damping[
            :, None
        ]

        unconverged = np.flatnonzero(_row_sums(np.abs(delta)) > self._settled)
        active = active[unconverged]
        delta = delta.take(unconverged, axis=0)
        self._received[receiver, active] += delta
        self._changes[receiver, active] += 1
        run_starts = find_run_starts(self._ends[receiver][active])
        updated_tokens = self._ends[receiver][active[run_starts]]
        log_odds[updated_tokens] += (
            np.add.reduceat(delta, run_starts)
            if len(run_starts) < len(active)
            else delta
        )
        return updated_tokens

    def expected_pairs(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the expected edge count for each label pair under the current beliefs."""
        source, target = (
            _normalise_rows(self._cavity(end, np.arange(len(self._shares)), log_odds))
            for end in (0, 1)
        )
        return self._potential * (
            (source / _row_sums((source @ self._potential) * target)).T @ target
        )

    def pairs_of(self, labels: np.ndarray) -> np.ndarray:
        """Return the observed edge count for each label pair, given one-hot token labels."""
        return labels[self._ends[0]].T @ labels[self._ends[1]]

    def _cavity(self, end: int, edges: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        """Return the unnormalised belief at one endpoint of each edge, excluding that edge's own message."""
        return _clipped_exp(
            log_odds.take(self._ends[end][edges], axis=0)
            - self._received[end].take(edges, axis=0)
        )


class _BeliefPropagation:
    """Converged messages on all ``edges``, with each token's beliefs in ``odds`` as log-odds relative to label 0."""

    def __init__(
        self, model: CrfModel, rows: np.ndarray, graph: TokenGraph, tolerance: float
    ):
        scores = sum(model.unary.take(row, axis=0) for row in rows)
        is_observed = graph.observed != UNLABELED
        scores[is_observed] = (
            2 * _MAX_LOG_ODDS * np.eye(scores.shape[1])[graph.observed[is_observed]]
        )
        self.odds = scores - scores[:, :1]
        self.edges = [
            _Edges(*endpoints, table, tolerance)
            for endpoints, table in zip(graph.edges, model.pairwise)
        ]
        self._settle(np.arange(len(scores)))
        if graph.shared is not None:
            anchors, mentions = self._skip_edges(
                np.flatnonzero(~is_observed), graph.shared[~is_observed]
            )
            self.edges.append(_Edges(anchors, mentions, model.skip, tolerance))
            self._settle(_union([anchors, mentions]))

    def beliefs(self) -> np.ndarray:
        """Return the normalised beliefs, with shape (n_tokens, n_labels)."""
        return _normalise_rows(_clipped_exp(self.odds))

    def _skip_edges(
        self, tokens: np.ndarray, group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return skip edges as (anchors, other mentions), sorted by anchor. Anchor ties go to the first mention."""
        order = np.lexsort(
            (-_row_sums(_clipped_exp(self.odds[tokens, 1:]))[:, 0], group_keys)
        )
        group_starts = find_run_starts(group_keys[order])
        tokens = tokens[order]
        anchors = np.repeat(
            tokens[group_starts], np.diff(group_starts, append=len(tokens))
        )
        non_anchors = np.flatnonzero(anchors != tokens)
        non_anchors = non_anchors[np.argsort(anchors[non_anchors], kind="stable")]
        return anchors[non_anchors], tokens[non_anchors]

    def _settle(self, changed: np.ndarray) -> None:
        """Run backward and forward passes until convergence, sending only from tokens whose beliefs changed."""
        while len(changed):
            backward_updates = [
                edges.send(1, changed, self.odds) for edges in self.edges
            ]
            changed = _union([changed, *backward_updates])
            changed = _union(
                backward_updates
                + [edges.send(0, changed, self.odds) for edges in self.edges]
            )


def _union(token_arrays: list[np.ndarray]) -> np.ndarray:
    sorted_tokens = np.sort(np.concatenate(token_arrays))
    return sorted_tokens[find_run_starts(sorted_tokens)]


def _clipped_exp(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))


def _row_sums(values: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", values)[:, None]


def _normalise_rows(values: np.ndarray) -> np.ndarray:
    return values / _row_sums(values)
