"""Span tagging for texts of any length with a character-level BiLSTM-CRF.

Texts are scored in overlapping sliding windows. In an overlap, each character uses the emission
scores from the window in which it is further from the edge. Viterbi decoding then runs over the
whole text, so spans that cross window boundaries are neither split nor duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import batched
from string import ascii_lowercase, digits, punctuation
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm import bilstm, crf
from barloom.llm.arrays import iter_batch_slices, to_code_points, find_equal_runs

WINDOW_CHARS = 320
OVERLAP_CHARS = 64
EXAMPLE_CHARS = 64

_MARGIN = OVERLAP_CHARS // 2
_STRIDE = WINDOW_CHARS - OVERLAP_CHARS
_WINDOWS_PER_BATCH = 1_024
_BATCH = 64
_WIDTH = 7
_HIDDEN = 10
_LEARNING_RATE = 0.03

# Each character group maps to one input symbol. Symbol 0 is also used for padding, and one extra
# final symbol covers out-of-vocabulary characters.
_CHAR_GROUPS = (
    "\n\r\x0b\x0c",
    " \t\xa0",
    digits,
    *(letter + letter.upper() for letter in ascii_lowercase),
    *punctuation,
)
_CODE_POINT_TO_GROUP = {
    ord(char): group_id for group_id, group in enumerate(_CHAR_GROUPS) for char in group
}
_SYMBOL_LOOKUP = np.array(
    [_CODE_POINT_TO_GROUP.get(code, len(_CHAR_GROUPS)) for code in range(256)], np.uint8
)


class Span(NamedTuple):
    """A labelled span covering code point offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A labelled text of up to ``EXAMPLE_CHARS`` characters. Spans may extend past its bounds."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class Tagger:
    """A trained BIO tagger. Span kind ``k`` uses begin tag ``2k + 1`` and inside tag ``2k + 2``."""

    kinds: Sequence[str]
    network: bilstm.BiLstmWeights

    @classmethod
    def from_bytes(cls, data: bytes) -> Tagger:
        """Deserialize a tagger from the output of ``to_bytes``."""
        arrays = dict(np.load(BytesIO(data)))
        return cls(arrays.pop("kinds").tolist(), bilstm.BiLstmWeights(**arrays))

    def to_bytes(self) -> bytes:
        """Serialize the span kinds and weights as a NumPy archive."""
        archive = BytesIO()
        np.savez(archive, kinds=list(self.kinds), **self.network._asdict())
        return archive.getvalue()

    def spans(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """Yield the predicted spans for each text, independent of the other texts in the batch."""
        n_windows = np.array(
            [-(-(len(text) + _MARGIN) // _STRIDE) for text in texts], np.intp
        )
        for batch_slice in iter_batch_slices(n_windows, _WINDOWS_PER_BATCH):
            yield from self._tag_block(
                texts[batch_slice], n_windows[batch_slice] * _STRIDE
            )

    def score(self, examples: Sequence[Example]) -> float:
        """Compute the exact-match span F1 score, skipping examples with truncated spans."""
        valid = [
            e
            for e in examples
            if all(0 <= s.start and s.end <= len(e.text) for s in e.spans)
        ]
        expected = {
            (i, span) for i, example in enumerate(valid) for span in example.spans
        }
        spans_per_text = self.spans([example.text for example in valid])
        predicted = {
            (i, span) for i, spans in enumerate(spans_per_text) for span in spans
        }
        return 2 * len(predicted & expected) / max(len(predicted) + len(expected), 1)

    def _tag_block(self, texts: Sequence[str], widths: np.ndarray) -> list[list[Span]]:
        padded_text = "".join(
            text.ljust(width, "\n") for text, width in zip(texts, widths)
        )
        positions, emissions = map(
            np.concatenate, zip(*self._uncertain(_text_to_symbols(padded_text)))
        )
        _, lengths = find_equal_runs(positions - np.arange(len(positions)))
        tags = crf.viterbi_decode(emissions, self.network.transitions, lengths)
        positions = positions[tags != crf.OUTSIDE_TAG]
        tags = tags[tags != crf.OUTSIDE_TAG]

        kind_ids = (tags - 1) // 2
        follows_gap = np.diff(positions, prepend=-2) > 1
        is_span_start = (
            (tags % 2 == 1) | follows_gap | (np.diff(kind_ids, prepend=0) != 0)
        )
        run_starts, lengths = find_equal_runs(np.cumsum(is_span_start))
        text_offsets = np.cumsum(widths) - widths
        text_ids = np.searchsorted(text_offsets, positions[run_starts], "right") - 1
        starts = positions[run_starts] - text_offsets[text_ids]
        spans_per_text: list[list[Span]] = [[] for _ in texts]
        for text_id, kind_id, start, length in np.c_[
            text_ids, kind_ids[run_starts], starts, lengths
        ].tolist():
            if (end := min(start + length, len(texts[text_id]))) > start:
                spans_per_text[text_id].append(Span(self.kinds[kind_id], start, end))
        return spans_per_text

    def _uncertain(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in order, the positions that may decode to a span, with their emission scores."""
        windows = sliding_window_view(np.pad(symbols, _MARGIN), WINDOW_CHARS)[::_STRIDE]
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = np.ascontiguousarray(
                windows[batch_start : batch_start + _WINDOWS_PER_BATCH].T
            )
            emissions = bilstm.compute_emissions(self.network, batch, _MARGIN)
            window, step = np.nonzero(
                crf.entity_candidate_mask(emissions, self.network.transitions).T
            )
            yield (batch_start + window) * _STRIDE + step, emissions[step, :, window]


def train(
    examples: Iterator[Example], kinds: Sequence[str], steps: int, seed: int
) -> Tagger:
    """Train a tagger on ``steps`` mini-batches from an infinite iterator of examples."""
    rng = np.random.default_rng(seed)
    network = bilstm.init_network(
        len(_CHAR_GROUPS) + 1, 2 * len(kinds) + 1, _WIDTH, _HIDDEN, rng
    )
    batches = (_encode_examples(batch, kinds) for batch in batched(examples, _BATCH))
    bilstm.fit(
        network, batches, _LEARNING_RATE * np.minimum(np.linspace(2, 0.02, steps), 1)
    )
    return Tagger(kinds, network)


def _text_to_symbols(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(to_code_points(text), mode="clip")


def _encode_examples(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    tags = np.zeros((EXAMPLE_CHARS, len(examples)), np.intp)
    for i, example in enumerate(examples):
        for kind, start, end in example.spans:
            tags[max(start, 0) : max(end, 0), i] = 2 * kinds.index(kind) + 2
            if 0 <= start < min(end, EXAMPLE_CHARS):
                tags[start, i] -= 1
    symbols = _text_to_symbols(
        "".join(example.text.ljust(EXAMPLE_CHARS, "\n") for example in examples)
    )
    return symbols.reshape(-1, EXAMPLE_CHARS).T, tags
