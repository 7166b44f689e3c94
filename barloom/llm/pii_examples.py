"""Extract and augment training examples for the PII tagger from labelled texts.

Labels tend to cover only one format per kind. Substituting synthetic values teaches the tagger the
formats that the patterns miss, and non-PII values inserted into plain text act as hard negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_lowercase, digits, punctuation

from barloom.llm.tagger import EXAMPLE_CHARS, Example, Span

# Template placeholders: 9 is a digit, N one to three digits, W a word, H a hex string, K an
# alphanumeric key, and P a punctuation mark.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W_WN@W.co.uk",
        "W-W@W.W.W",
        "W+W@W-W.de",
        "W[at]W.W",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
        "9999999999999999",
    ),
    "phone": ("(999) 999-9999", "999-999-9999", "+99 99 9999 9999", "+99999999999"),
}
NON_PII_TEMPLATES = (
    *(
        "N",
        "N.",
        "9999",
        "99999",
        "999999",
        "N N",
        "N%",
        "$N.99",
        "N,999",
        "N,999,999",
        "+N",
    ),
    *("9.9", "9.9.", "N.N", "v9.N.N", "(N)", "(9999)", "[N]", "N-N", "9999-9999"),
    *("9999-99-99", "99/99/9999", "99:99", "99:99:99", "W-N", "WN", "W_W", "W-W", "@W"),
    *(
        "W.com",
        "www.W.org",
        "https://W.W/W/N",
        "H",
        "K",
        "W=H",
        '"H"',
        "WP",
        "PW",
        "WPPP",
        "P",
    ),
)

# Suffixes that can follow a value. The tagger sees the end of a text as a long run of newlines.
_ENDINGS = (". ", ", ", "\n", ".\n", "\n" * EXAMPLE_CHARS, "." + "\n" * EXAMPLE_CHARS)
_PII_AUGMENTATION_RATE = 0.6
_NON_PII_AUGMENTATION_RATE = 0.7


def extract_excerpts(
    text: str, spans: Sequence[Span], rng: Random
) -> Iterator[Example]:
    """Yield one random excerpt and one around each span, each up to twice the example length."""
    sorted_spans = sorted(spans, key=lambda span: span.start)
    center = rng.randint(0, len(text))
    yield _slice_example(
        Example(text, sorted_spans), max(center - EXAMPLE_CHARS, 0), 2 * EXAMPLE_CHARS
    )
    for i, span in enumerate(sorted_spans):
        nearby_spans = sorted_spans[max(i - EXAMPLE_CHARS, 0) : i + EXAMPLE_CHARS]
        start = max((span.start + span.end) // 2 - EXAMPLE_CHARS, 0)
        yield _slice_example(Example(text, nearby_spans), start, 2 * EXAMPLE_CHARS)


def is_unambiguous(excerpt: Example) -> bool:
    """Return False if the excerpt contains an unlabelled number of 12 or more digits.

    Only a checksum distinguishes such a number from a labelled one.
    """
    return all(
        any(span.start <= match.start() < span.end for span in excerpt.spans)
        for match in re.finditer("[0-9]{12,}", excerpt.text)
    )


def generate_augmented_examples(
    excerpts: Sequence[Example], rng: Random
) -> Iterator[Example]:
    """Yield augmented examples indefinitely, alternating positives and negatives (no spans)."""
    positives = [excerpt for excerpt in excerpts if excerpt.spans]
    negatives = [excerpt for excerpt in excerpts if not excerpt.spans] or [
        Example("", [])
    ]
    while True:
        excerpt = rng.choice(positives)
        kind, start, end = rng.choice(excerpt.spans)
        if (
            start >= 0
            and kind in PII_TEMPLATES
            and rng.random() < _PII_AUGMENTATION_RATE
        ):
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            suffix = rng.choice(("", "", "", rng.choice(punctuation), *_ENDINGS))
            excerpt, end = _replace(excerpt, start, end, value + suffix), start + len(
                value
            )
            excerpt = Example(excerpt.text, [*excerpt.spans, Span(kind, start, end)])
        yield _crop_around_span(excerpt, start, end, rng)

        excerpt = rng.choice(negatives)
        start = excerpt.text.find(" ", len(excerpt.text) // 2) + 1
        template = rng.choice(NON_PII_TEMPLATES) + rng.choice((" ", " ", *_ENDINGS))
        value = (
            _fill_template(template, rng)
            if rng.random() < _NON_PII_AUGMENTATION_RATE
            else ""
        )
        yield _crop_around_span(
            _replace(excerpt, start, start, value), start, start + len(value), rng
        )


def _fill_template(template: str, rng: Random) -> str:
    placeholders = {
        "9": (digits, 1, 1),
        "N": (digits, 1, 3),
        "W": (ascii_lowercase, 2, 8),
        "H": (digits + "abcdef", 8, 40),
        "K": (digits + ascii_lowercase, 8, 32),
        "P": (punctuation, 1, 1),
    }

    def fill_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length = placeholders[match[0]]
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    return re.sub("[9NWHKP]", fill_placeholder, template)


def _replace(example: Example, start: int, end: int, value: str) -> Example:
    """Replace a text range with ``value``, dropping overlapping spans and shifting later ones."""
    shift = len(value) - (end - start)
    before = [span for span in example.spans if span.end <= start]
    after = [
        Span(s.kind, s.start + shift, s.end + shift)
        for s in example.spans
        if s.start >= end
    ]
    return Example(example.text[:start] + value + example.text[end:], before + after)


def _crop_around_span(example: Example, start: int, end: int, rng: Random) -> Example:
    left_context = rng.randint(0, max(EXAMPLE_CHARS - (end - start), 0))
    return _slice_example(example, max(start - left_context, 0), EXAMPLE_CHARS)


def _slice_example(example: Example, start: int, length: int) -> Example:
    overlapping = [
        span
        for span in example.spans
        if span.end > start and span.start < start + length
    ]
    spans = [
        Span(span.kind, span.start - start, span.end - start) for span in overlapping
    ]
    return Example(example.text[start : start + length], spans)
