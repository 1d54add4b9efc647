"""A character-level BiLSTM-CRF span tagger implemented in NumPy.

The model follows Lample et al., "Neural Architectures for Named Entity Recognition" (2016), applied to
characters. Tags use the BIO scheme: tag 0 is outside, and each span kind has a begin tag and an inside tag.
Batched arrays use the axis order (position, feature, window).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candor.functions.sampling import SEED
from candor.storage import Folder

# Windows overlap by twice the margin. Each character is scored by the window whose core (central region) contains it.
WINDOW_SIZE = 192
MARGIN_SIZE = 24
CORE_SIZE = WINDOW_SIZE - 2 * MARGIN_SIZE
# Decoding penalty for opening a span, since spans are far rarer in a corpus than in labelled examples.
SPAN_PENALTY = 5.0

_OUTSIDE_TAG = 0
_PADDING, _UPPER, _LOWER, _OTHER = range(4)
_N_SYMBOLS = 128
# Avoid a power of two: such row lengths cause CPU cache conflict misses.
_WINDOW_BATCH_SIZE = 496
# Span gain bounds are subject to rounding error, so only prune a span if its bound falls short by this much.
_ROUNDING_TOLERANCE = 0.1


def _encode_character(character: str) -> int:
    """Map a character to a symbol ID. Visible non-digit ASCII keeps its code; the rest map to a character class."""
    if character.isdecimal():
        return ord("0")
    if character.isspace():
        return ord("\n" if character in "\r\n" else " ")
    if character.isascii() and character.isprintable():
        return ord(character)
    return _UPPER if character.isupper() else _LOWER if character.isalpha() else _OTHER


# The lookup table ends at the first CJK ideograph; all higher code points are clipped to that entry.
_SYMBOL_TABLE = np.array(
    [_encode_character(chr(code)) for code in range(0x4E01)], np.uint8
)


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


class Span(NamedTuple):
    """A labelled half-open range [`start`, `stop`) of code point offsets."""

    kind: str
    start: int
    stop: int


class TaggerWeights(NamedTuple):
    """Model weights. `gates` and `output` stack the forward and backward LSTMs; `transitions[a, b]` scores a -> b."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, n_tags: int, n_hidden: int, n_embedded: int, rng: np.random.Generator
    ) -> TaggerWeights:
        gates = rng.normal(
            0,
            0.6 / np.sqrt(n_hidden + n_embedded),
            (2, 4 * n_hidden, n_hidden + n_embedded + 1),
        )
        # Use a positive bias so the forget gates start open.
        gates[:, n_hidden : 2 * n_hidden, -1] = 0.75
        embedding = rng.normal(0, 1, (n_embedded, _N_SYMBOLS))
        output = rng.normal(0, 0.3, (2, n_tags, n_hidden))
        arrays = (
            embedding,
            gates,
            output,
            3.0 * np.eye(n_tags, 1),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in arrays))


def _run_lstms(
    weights: TaggerWeights,
    symbols: np.ndarray,
    trace: list | None = None,
    margin: int = 0,
) -> np.ndarray:
    """Run the forward and backward LSTMs together, skipping the last `margin` steps of each.

    Returns each direction's contribution to the tag scores, before the first step and after every step. All steps
    reuse three buffers that stay in the CPU cache. They are copied only when a `trace` is provided.
    """
    n_steps, n_windows, (_, n_tags, n_hidden) = (
        len(symbols) - margin,
        symbols.shape[1],
        weights.output.shape,
    )
    embedded = weights.embedding.take(symbols, axis=1)
    outputs = np.empty((n_steps + 1, 2, n_tags, n_windows), weights.gates.dtype)
    outputs[0] = 0

    # Put the feature axis before the direction axis so each gate is contiguous in memory.
    gates, inputs, cell = (
        np.zeros((n, 2, n_windows), outputs.dtype)
        for n in (*weights.gates.shape[1:], n_hidden)
    )
    sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        : 3 * n_hidden
    ], np.split(gates, 4)
    # Each step's input is the previous hidden state, a character embedding and a constant 1 for the bias.
    hidden, char_embedding = inputs[:n_hidden], inputs[n_hidden:-1]
    inputs[-1] = 1
    bi_inputs, bi_gates, bi_cell, bi_hidden = (
        array.swapaxes(0, 1) for array in (inputs, gates, cell, hidden)
    )
    for step in range(n_steps):
        char_embedding[:, 0], char_embedding[:, 1] = (
            embedded[:, step],
            embedded[:, -1 - step],
        )
        np.matmul(weights.gates, bi_inputs, out=bi_gates)
        # (1 + tanh x) / 2 is a sigmoid, so one tanh call covers the three gates and the candidate cell state.
        np.tanh(gates, out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        if trace is not None:
            trace.append((bi_inputs.copy(), bi_gates.copy(), bi_cell.copy()))
        cell *= forget_gate
        candidate *= input_gate
        cell += candidate
        np.tanh(cell, out=hidden)
        hidden *= output_gate
        np.matmul(weights.output, bi_hidden, out=outputs[step + 1])
    return outputs


def _tag_scores(weights: TaggerWeights, outputs: np.ndarray) -> np.ndarray:
    scores = outputs[1:, 0] + outputs[:0:-1, 1]
    scores += weights.bias
    return scores


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `tags` and its gradients with respect to `scores` and `transitions`.

    Every path starts and ends at the outside tag. The forward and backward variables are rescaled at each step.
    """
    max_scores = scores.max(axis=1, keepdims=True)
    outside = np.broadcast_to(np.eye(len(transitions), 1), (1, *scores.shape[1:]))
    emissions = np.concatenate(
        [outside, np.exp(scores - max_scores, dtype=float), outside]
    )
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.ones((len(emissions), 1, scores.shape[2]))
    for step in range(1, len(emissions)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    emissions /= scales
    for step in reversed(range(1, len(emissions))):
        backward[step - 1] = exp_transitions @ (emissions[step] * backward[step])

    targets = np.concatenate(
        [outside, np.arange(len(transitions))[:, None] == tags[:, None], outside]
    )
    observed_counts = np.tensordot(targets[:-1], targets[1:], [(0, 2), (0, 2)])
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (emissions * backward)[1:], [(0, 2), (0, 2)]
    )
    loss = (
        np.log(scales).sum()
        + max_scores.sum()
        - (targets[1:-1] * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (forward * backward - targets)[1:-1].astype(scores.dtype),
        expected_counts - observed_counts,
    )


def loss_and_gradients(
    weights: TaggerWeights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, TaggerWeights]:
    """Compute the loss and gradients for a batch of windows using backpropagation through time."""
    n_hidden, trace = weights.output.shape[2], []
    outputs = _run_lstms(weights, symbols, trace)
    loss, d_scores, d_transitions = _crf_loss(
        _tag_scores(weights, outputs), weights.transitions, tags
    )

    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden_from_output = weights.output.mT @ d_outputs
    inputs, gates, prev_cell = map(np.stack, zip(*trace, strict=True))
    gates = gates.reshape(len(gates), 2, 4, n_hidden, -1)
    input_gate, forget_gate, output_gate, candidate = gates.transpose(2, 0, 1, 3, 4)
    tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * candidate)
    cell_derivative = output_gate * (1 - tanh_cell**2)
    # Start with each gate's local derivative; the loop below turns it into the loss gradient in place.
    d_gates = (
        2
        * gates
        * (1 - gates)
        * np.stack([candidate, prev_cell, tanh_cell, input_gate], axis=2)
    )
    d_gates[:, :, 3] = input_gate * (1 - candidate**2)

    d_gates_flat = d_gates.reshape(len(d_gates), 2, 4 * n_hidden, -1)
    d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
    d_cell = np.zeros_like(cell_derivative[0])
    for step in reversed(range(len(d_gates))):
        d_hidden = d_hidden_from_output[step] + d_inputs[step + 1, :, :n_hidden]
        d_cell += d_hidden * cell_derivative[step]
        d_gates_flat[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        np.matmul(weights.gates.mT, d_gates_flat[step], out=d_inputs[step])
        d_cell *= forget_gate[step]

    d_embedded = (d_inputs[:-1, 0] + d_inputs[-2::-1, 1])[:, n_hidden:-1].transpose(
        1, 0, 2
    )
    return loss, TaggerWeights(
        np.array(
            [
                np.bincount(symbols.ravel(), row.ravel(), _N_SYMBOLS)
                for row in d_embedded
            ]
        ),
        (d_gates_flat @ inputs.mT).sum(axis=0),
        (d_outputs @ (output_gate * tanh_cell).mT).sum(axis=0),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def _max_transition_score(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the maximum emission plus transition score over all tags. Looping over tags avoids copying `scores`."""
    best = np.full_like(scores[:, 0], -np.inf)
    for tag in np.flatnonzero(transitions != -np.inf):
        np.maximum(best, scores[:, tag] + transitions[tag], out=best)
    return best


def _span_gains(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return upper bounds on a span's gain up to each position, from extending it there, and from closing it.

    Gains are relative to the all-outside path. This is the Viterbi recursion with all span tags merged into
    one state that uses their best transition scores.
    """
    gains = transitions - transitions[_OUTSIDE_TAG, _OUTSIDE_TAG]
    inside = slice(_OUTSIDE_TAG + 1, None)
    best, extend_gain = (
        _max_transition_score(scores[:, inside], transition_gains)
        - scores[:, _OUTSIDE_TAG]
        for transition_gains in (
            gains[_OUTSIDE_TAG, inside],
            gains[inside, inside].max(axis=0),
        )
    )
    for step in range(1, len(best)):
        np.maximum(best[step], best[step - 1] + extend_gain[step], out=best[step])
    return best, extend_gain, gains[inside, _OUTSIDE_TAG].max()


def may_hold_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask over windows that is False only where the Viterbi path contains no span."""
    best, _, close_gain = _span_gains(scores, transitions)
    return best.max(axis=0) + close_gain > 0


def may_overlap_span(
    batches: Iterable[np.ndarray], transitions: np.ndarray
) -> np.ndarray:
    """Return a mask over consecutive cores that is False only where no span overlaps, whichever range is decoded.

    A span lies within one core, crosses into the next, or covers entire cores. Scores are streamed in batches,
    and only the gain bounds for these cases are retained.
    """
    gains = []
    for scores in batches:
        best, extend_gain, close_gain = _span_gains(
            scores, _mask_invalid_transitions(transitions)
        )
        cumulative_gain = extend_gain.cumsum(axis=0)
        # Instead of covering the core, a path can close the span before it and reopen at its last character.
        # That costs at most one emission score and three transitions.
        reopen_cost = np.ptp(scores[-1], axis=0) + 3 * np.ptp(transitions)
        within_gain = best.max(axis=0) + close_gain
        prefix_gain = cumulative_gain.max(axis=0) + close_gain
        gains.append(
            np.stack(
                [within_gain, best[-1], prefix_gain, cumulative_gain[-1] + reopen_cost]
            )
        )
    within_gain, suffix_gain, prefix_gain, cover_gain = (
        np.concatenate(gains, axis=1) + _ROUNDING_TOLERANCE
    )
    may_cross = suffix_gain[:-1] + prefix_gain[1:] > 0
    return (
        (within_gain > 0)
        | np.append(may_cross, False)
        | np.append(False, may_cross)
        | _dilate_mask(cover_gain > 0)
    )


def _dilate_mask(mask: np.ndarray) -> np.ndarray:
    return mask | np.roll(mask, 1) | np.roll(mask, -1)


def _mask_invalid_transitions(transitions: np.ndarray) -> np.ndarray:
    """Return `transitions` with -inf wherever an inside tag would not follow a tag of the same span kind."""
    tags = np.arange(len(transitions))
    kinds = (tags - 1) // 2
    is_inside_tag = (tags != _OUTSIDE_TAG) & (tags % 2 == 0)
    return np.where(is_inside_tag & (kinds[:, None] != kinds), -np.inf, transitions)


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path for each sequence in `scores` (position, tag), starting and ending at the outside tag.

    `starts` gives the first row of each sequence. Step i processes position i of all sequences that are long enough.
    """
    lengths = np.diff(starts, append=len(scores))
    starts = starts[np.argsort(-lengths, kind="stable")]
    n_active = (len(starts) - np.cumsum(np.bincount(lengths))[:-1]).tolist()

    best = np.zeros((len(starts), len(transitions)))
    backpointers = np.zeros(scores.shape, np.uint8)
    best[:, _OUTSIDE_TAG + 1 :] = -np.inf
    for step, n in enumerate(n_active):
        totals = best[:n, None, :] + transitions.T
        backpointers[starts[:n] + step] = totals.argmax(axis=2)
        best[:n] = totals.max(axis=2) + scores[starts[:n] + step]

    tags = np.zeros(len(scores), np.uint8)
    current = (best + transitions[:, _OUTSIDE_TAG]).argmax(axis=1)
    for step, n in reversed(list(enumerate(n_active))):
        tags[starts[:n] + step] = current[:n]
        current[:n] = backpointers[starts[:n] + step, current[:n]]
    return tags


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and hyperparameters for training with Adam."""

    n_hidden: int = 12
    n_embedded: int = 8
    n_steps: int = 500
    batch_size: int = 24
    learning_rate: float = 0.025
    seed: int = SEED


def _fit(
    weights: TaggerWeights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    training: TrainingConfig,
) -> TaggerWeights:
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (symbols, tags) in enumerate(batches, 1):
        _, gradients = loss_and_gradients(weights, symbols, tags)
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        learning_rate = training.learning_rate * min(
            1, 2 * (1 - (step - 1) / training.n_steps)
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            clipped = gradient / max(norm, training.batch_size)
            m += 0.1 * (clipped - m)
            v += 0.01 * (clipped**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return weights


@dataclass(frozen=True)
class SpanTagger:
    kinds: tuple[str, ...]
    weights: TaggerWeights

    @classmethod
    def train(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        training: TrainingConfig = TrainingConfig(),
    ) -> SpanTagger:
        """Train on labelled texts of at most `WINDOW_SIZE` characters. Spans may extend past either end of a text."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        rng = np.random.default_rng(training.seed)
        weights = TaggerWeights.random(
            1 + 2 * len(kinds), training.n_hidden, training.n_embedded, rng
        )
        if not kinds:
            return cls(kinds, weights)

        symbols, tags = np.zeros((2, WINDOW_SIZE, len(examples)), np.uint8)
        for column, (text, spans) in enumerate(examples):
            # Pad short texts on both sides to match the padding at document boundaries.
            rows = np.arange(len(text)) + rng.integers(WINDOW_SIZE - len(text) + 1)
            symbols[rows, column] = _encode_text(text)
            for kind, start, stop in spans:
                positions = np.arange(max(start, 0), min(stop, len(text)))
                tags[rows[positions], column] = (
                    1 + 2 * kinds.index(kind) + (positions > start)
                )
        batch_indices = rng.integers(
            len(examples), size=(training.n_steps, training.batch_size)
        )
        return cls(
            kinds,
            _fit(
                weights,
                ((symbols[:, idx], tags[:, idx]) for idx in batch_indices),
                training,
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> SpanTagger:
        state = folder.read_note()
        return cls(
            tuple(state["kinds"]),
            TaggerWeights(
                *(np.array(state[name], np.float32) for name in TaggerWeights._fields)
            ),
        )

    def save(self, folder: Folder) -> None:
        folder.write_note(
            kinds=self.kinds,
            **{name: array.tolist() for name, array in self.weights._asdict().items()},
        )

    @property
    def _transitions(self) -> np.ndarray:
        transitions = self.weights.transitions.copy()
        transitions[_OUTSIDE_TAG, _OUTSIDE_TAG + 1 :] -= SPAN_PENALTY
        return transitions

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, in order.

        The LSTMs score every window. Around windows whose Viterbi path may contain a span, core scores are
        concatenated and decoded as one sequence, so predictions cannot conflict and spans can exceed the window size.
        """
        if not self.kinds or not any(texts):
            return [[] for _ in texts]
        n_cores = np.array([-(-len(text) // CORE_SIZE) for text in texts], np.int64)
        # Prepend one core of padding to each text so no window overlaps two texts.
        offsets = CORE_SIZE * (np.cumsum(n_cores + 1) - n_cores)
        symbols = np.zeros(CORE_SIZE * (n_cores.sum() + len(texts) + 2), np.uint8)
        for offset, text in zip(offsets, texts, strict=True):
            symbols[offset : offset + len(text)] = _encode_text(text)

        positions, scores = self._scores_around_spans(symbols)
        is_sequence_start = np.diff(positions, prepend=-2) > 1
        tags = viterbi_decode(
            scores,
            np.flatnonzero(is_sequence_start),
            _mask_invalid_transitions(self._transitions),
        ).astype(np.int64)
        kinds = (tags - 1) // 2
        is_boundary = (
            is_sequence_start | (tags % 2 == 1) | (np.diff(kinds, prepend=-1) != 0)
        )

        spans: list[list[Span]] = [[] for _ in texts]
        predictions = np.stack(
            [
                kinds[is_boundary],
                positions[is_boundary],
                positions[np.roll(is_boundary, -1)] + 1,
            ]
        )[:, kinds[is_boundary] >= 0]
        text_indices = np.searchsorted(offsets, predictions[1], "right") - 1
        predictions[1:] -= offsets[text_indices]
        for text_idx, (kind, start, stop) in zip(
            text_indices, predictions.T.tolist(), strict=True
        ):
            spans[text_idx].append(Span(self.kinds[kind], start, stop))
        return spans

    def _score_windows(
        self, symbols: np.ndarray, core_indices: np.ndarray, margin: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of core indices and their windows' tag scores, with `margin` trimmed from both ends."""
        for start in range(0, len(core_indices), _WINDOW_BATCH_SIZE):
            batch = core_indices[start : start + _WINDOW_BATCH_SIZE]
            windows = np.ascontiguousarray(
                sliding_window_view(symbols, WINDOW_SIZE)[
                    CORE_SIZE * batch - MARGIN_SIZE
                ].T
            )
            yield batch, _tag_scores(
                self.weights, _run_lstms(self.weights, windows, margin=margin)[margin:]
            )

    def _scores_around_spans(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and tag scores for characters whose window, or an adjacent one, may contain a span.

        Cores that cannot overlap a span are pruned first. Pruning does not need margin scores, so full windows
        are scored only around the remaining candidates.
        """
        has_text = symbols[::CORE_SIZE] != _PADDING
        is_candidate, has_span = np.zeros((2, len(has_text)), bool)
        core_scores = (
            scores
            for _, scores in self._score_windows(
                symbols, np.flatnonzero(has_text), MARGIN_SIZE
            )
        )
        is_candidate[has_text] = may_overlap_span(core_scores, self._transitions)

        candidates = np.flatnonzero(is_candidate)
        cores_to_score = np.flatnonzero(has_text & _dilate_mask(is_candidate))
        scores = np.empty(
            (len(candidates), CORE_SIZE, len(self.weights.transitions)), np.float32
        )
        for core_indices, window_scores in self._score_windows(symbols, cores_to_score):
            has_span[core_indices] = may_hold_span(window_scores, self._transitions)
            mask = is_candidate[core_indices]
            scores[np.searchsorted(candidates, core_indices[mask])] = window_scores[
                MARGIN_SIZE:-MARGIN_SIZE
            ].transpose(2, 0, 1)[mask]
        positions = CORE_SIZE * candidates[:, None] + np.arange(CORE_SIZE)
        should_decode = (symbols[positions] != _PADDING) & _dilate_mask(has_span)[
            candidates, None
        ]
        return positions[should_decode], scores[should_decode]
