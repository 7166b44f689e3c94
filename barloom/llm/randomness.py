"""Spark expressions that test whether a token is uniformly random over its encoding's alphabet."""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    element_at,
    exp,
    get,
    instr,
    least,
    length,
    lit,
    sequence,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from barloom.llm.expressions import indices, let, total


@dataclass(frozen=True)
class Encoding:
    """An encoding's alphabet, split into character classes, and the regex that detects it."""

    name: str
    classes: tuple[str, ...]
    pattern: str


# Order matters: the first matching encoding is used. Single-case encodings require a digit, or they
# would match every long word. URL-safe base64 characters are normalized to the standard ones.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef"), "[0-9a-f]+"),
    Encoding("upper_hex", (digits, "ABCDEF"), "[0-9A-F]+"),
    Encoding("base32", (ascii_uppercase, "234567"), "(?=.*[2-7])[A-Z2-7]+"),
    Encoding("base36", (digits, ascii_lowercase), "(?=.*[0-9])[0-9a-z]+"),
    Encoding("upper_base36", (digits, ascii_uppercase), "(?=.*[0-9])[0-9A-Z]+"),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase), "[0-9A-Za-z]+"),
    Encoding(
        "base64", (ascii_uppercase, ascii_lowercase, digits, "+/"), "[A-Za-z0-9+/_-]+"
    ),
)


def normal_sf(z: Column) -> Column:
    """Approximate the standard normal survival function to within 0.3% (Börjesson and Sundberg)."""

    def survival(x: Column) -> Column:
        density = exp(-x * x / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        return when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, survival)


def chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function at ``statistic`` (Wilson and Hilferty)."""
    variance = 2 / (9 * dof)
    return normal_sf((cbrt(statistic / dof) - (1 - variance)) / sqrt(variance))


def run_randomness_tests(token: Column) -> Column:
    """Return the inferred ``encoding`` and per-test p-values for a token of at least two characters.

    - ``uniformity``: chi-squared test on character counts;
    - ``balance``: chi-squared test on character class counts, which has power on short tokens;
    - ``runs``: runs test on the lower and upper halves of the alphabet;
    - ``serial``: lag-1 serial correlation test on the character values.

    ``p_value`` combines them with a Bonferroni correction, since the tests are not independent.
    """

    def compute_p_values(encoding: Column, values: Column) -> Column:
        alphabet_size = length(encoding["alphabet"])
        return struct(
            encoding["name"].alias("encoding"),
            _chi_squared_test(values, sequence(lit(0), alphabet_size)).alias(
                "uniformity"
            ),
            _chi_squared_test(values, encoding["class_bounds"]).alias("balance"),
            _runs_test(values, alphabet_size).alias("runs"),
            _serial_correlation_test(values, alphabet_size).alias("serial"),
        )

    def decode_and_test(encoding: Column) -> Column:
        characters = split(translate(token, "-_", "+/"), "")
        values = transform(
            characters, lambda char: instr(encoding["alphabet"], char) - 1
        )
        return let(values, lambda decoded: compute_p_values(encoding, decoded))

    def combine_p_values(results: Column) -> Column:
        p_values = [
            results[name] for name in ("uniformity", "balance", "runs", "serial")
        ]
        return results.withField(
            "p_value", least(least(*p_values) * len(p_values), lit(1.0))
        )

    return let(let(_infer_encoding(token), decode_and_test), combine_p_values)


def _infer_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        bounds = [
            len("".join(encoding.classes[:n])) for n in range(len(encoding.classes) + 1)
        ]
        encoding_struct = struct(
            lit(encoding.name).alias("name"),
            lit("".join(encoding.classes)).alias("alphabet"),
            lit(bounds).alias("class_bounds"),
        )
        return when(token.rlike(f"^{encoding.pattern}$"), encoding_struct)

    return coalesce(*map(match_encoding, ENCODINGS))


def _chi_squared_test(values: Column, bin_edges: Column) -> Column:
    """Return Pearson's chi-squared p-value over ``bin_edges``, which end at the alphabet size."""

    def compute_p_value(edges: Column) -> Column:
        def chi_squared_term(bin_index: Column) -> Column:
            low = get(edges, bin_index)
            high = get(edges, bin_index + 1)
            observed = size(
                F.filter(values, lambda value: (value >= low) & (value < high))
            )
            expected = (high - low) / element_at(edges, -1) * size(values)
            return F.pow(observed - expected, 2) / expected

        n_bins = size(edges) - 1
        return chi_squared_sf(
            total(transform(indices(n_bins), chi_squared_term), "double"), n_bins - 1
        )

    return let(bin_edges, compute_p_value)


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet.

    The halves map to -1 and +1, so the product of adjacent signs is negative exactly where a run ends.
    """
    return _autocorrelation_p_value(
        transform(values, lambda value: signum(value - (alphabet_size - 1) / 2))
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    return _autocorrelation_p_value(
        transform(values, lambda value: (value - (alphabet_size - 1) / 2) / stddev)
    )


def _autocorrelation_p_value(standardized: Column) -> Column:
    """Return the two-sided lag-1 autocorrelation p-value for values with mean 0 and variance 1."""

    def compute_p_value(scores: Column) -> Column:
        n_pairs = size(scores) - 1
        products = transform(
            indices(n_pairs), lambda i: get(scores, i) * get(scores, i + 1)
        )
        return 2 * normal_sf(F.abs(total(products, "double")) / sqrt(n_pairs))

    return let(standardized, compute_p_value)
