"""Statistical tests of whether a token could have been sampled uniformly from its encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of common key encodings, ordered from smallest alphabet to largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}
_MIN_P_VALUE = 1e-60


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that contains all of the token's symbols, or None if there is none.

    Numbers and single-case or capitalized words are not treated as keys and also return None.
    """
    if token.isdigit() or (
        token.isalpha() and (token.isupper() or token[1:].islower())
    ):
        return None
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return Fisher's combined p-value for the tests: roughly uniform for random tokens, near 0 for non-random ones."""
    values = [_SYMBOL_VALUES[encoding][symbol] for symbol in token]
    alphabet_size = len(_SYMBOL_VALUES[encoding])
    p_values = [
        symbol_uniformity(values, alphabet_size),
        class_uniformity(token, ENCODINGS[encoding]),
        runs_test(values, alphabet_size),
        serial_correlation(values),
    ]
    return chi_squared_tail(
        -2 * sum(math.log(max(p, _MIN_P_VALUE)) for p in p_values), 2 * len(p_values)
    )


def symbol_uniformity(values: list[int], alphabet_size: int) -> float:
    """Return the p-value of a chi-squared test that all symbols are equally likely."""
    sum_of_squares = sum(count * count for count in Counter(values).values())
    return chi_squared_tail(
        sum_of_squares * alphabet_size / len(values) - len(values), alphabet_size - 1
    )


def class_uniformity(token: str, classes: tuple[str, ...]) -> float:
    """Return the p-value of a chi-squared test on character class counts.

    This test has power even when the token is shorter than its alphabet.
    """
    expected_per_symbol = len(token) / sum(map(len, classes))
    counts = [
        (sum(symbol in members for symbol in token), expected_per_symbol * len(members))
        for members in classes
    ]
    return chi_squared_tail(
        sum((observed - expected) ** 2 / expected for observed, expected in counts),
        len(classes) - 1,
    )


def runs_test(values: list[int], alphabet_size: int) -> float:
    """Return the two-sided p-value for the number of runs in the lower and upper halves of the alphabet."""
    transitions = sum(
        (2 * prev < alphabet_size) != (2 * curr < alphabet_size)
        for prev, curr in pairwise(values)
    )
    num_pairs = len(values) - 1
    return math.erfc(abs(2 * transitions - num_pairs) / math.sqrt(2 * num_pairs))


def serial_correlation(values: list[int]) -> float:
    """Return the two-sided p-value for circular lag-1 autocorrelation (Knuth, volume 2, section 3.3.2)."""
    n, squared_sum = len(values), sum(values) ** 2
    denominator = n * sum(value * value for value in values) - squared_sum
    if not denominator:
        return 0.0
    correlation = (
        n * sum(prev * curr for prev, curr in pairwise(values + values[:1]))
        - squared_sum
    ) / denominator
    std_dev = math.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return math.erfc(abs(correlation + 1 / (n - 1)) / std_dev / math.sqrt(2))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    powers = [dof % 2 / 2 + i for i in range(dof // 2)]
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_statistic)))
