"""64-bit hashing of array ranges and winnowing fingerprints. All hash arithmetic is modulo 2**64."""

import numpy as np

from marketsquare.llm.packed import WordRanges, is_run_start, concat_ranges

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_powers_cache: dict[int, np.ndarray] = {}


def splitmix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Return the output at index ``salt`` of a SplitMix64 generator seeded with each of ``values``."""
    increment = (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(
        _BASE
    )
    mixed = values.astype(np.uint64, copy=False) + increment
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _get_powers(base: int, count: int) -> np.ndarray:
    if len(_powers_cache.get(base, ())) <= count:
        _powers_cache[base] = np.cumprod(
            np.full(1 << count.bit_length(), base, np.uint64)
        )
    return _powers_cache[base][:count]


def hash_ranges(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each range of ``values``. The hash depends on content only, not position."""
    size = len(values)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.add(values, np.uint64(1), out=prefix_sums[1:])
    prefix_sums[1:] *= _get_powers(_BASE, size)
    np.cumsum(prefix_sums, out=prefix_sums)
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _get_powers(_BASE_INVERSE, size + 1)[starts]
    )


def hash_words(words: WordRanges) -> np.ndarray:
    """Return one hash per word."""
    return hash_ranges(words.data, words.starts, words.ends)


def winnow(
    tokens: np.ndarray, offsets: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Select fingerprints as in Schleimer, Wilkerson and Aiken, "Winnowing" (2003).

    Each sliding window of ``window_size`` tokens within a text selects its leftmost minimum n-gram hash, so
    identical windows select the same fingerprint at the same relative offset. Returns each fingerprint's hash and
    position, and the start and end of the span covered by the windows that selected it.
    """
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts, starts
    num_ngrams = len(tokens) - ngram_size + 1
    hashes = hash_ranges(tokens, slice(num_ngrams), slice(ngram_size, None))
    rolling_min = hashes & ~_LOW_32_MASK | np.arange(num_ngrams, dtype=np.uint64)
    span = 1
    ngrams_per_window = window_size - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    selected = rolling_min[starts]
    first_windows = np.flatnonzero(is_run_start(selected))
    last_windows = np.append(first_windows[1:], len(starts)) - 1
    positions = (selected[first_windows] & _LOW_32_MASK).astype(np.int64)
    return (
        hashes[positions],
        positions,
        starts[first_windows],
        starts[last_windows] + window_size,
    )
