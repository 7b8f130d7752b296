"""Word shingles of whole texts as 64-bit hashes, MinHash values and odd sketches.

Everything here works on one Arrow batch inside a task. Words are maximal
runs of bytes other than space and 0x09-0x0D; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that nearby inputs share no bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; of the whole sequence if it is shorter."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    # Prefix sums of a polynomial: a difference of two, moved back to
    # position 0, is the hash of the bytes between them.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    span = min(size, len(words))
    first, last = starts[: len(words) - span + 1], ends[span - 1:]
    return mix((sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first])


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of one text.

    A text with fewer words has its whole word sequence as its only
    shingle; a text without words, or a null, has none.
    """
    return np.unique(window_hashes((text or "").encode("utf-8", "surrogatepass").lower().split(), size))


class MinHasher:
    """``count`` MinHash values of a shingle set, by fixed random permutations."""

    def __init__(self, count: int, seed: int = 7):
        random = np.random.Generator(np.random.PCG64(seed))
        self.flips = random.integers(0, 1 << 63, count, dtype=np.uint64)
        self.factors = random.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, shingles: np.ndarray, block: int = 4096) -> np.ndarray:
        """The minimum under every permutation; blocks bound the memory of long texts."""
        least = np.full(len(self.flips), np.iinfo(np.uint64).max, dtype=np.uint64)
        for i in range(0, len(shingles), block):
            part = (shingles[i:i + block, None] ^ self.flips) * self.factors
            np.minimum(least, part.min(axis=0), out=least)
        return least


# Larger sets are sampled; a sample has at most this many values.
WHOLE_SET = 4096
SAMPLES = 1024
SKETCH_BITS = 2048


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples by one permutation: the least hash in each of ``SAMPLES`` ranges.

    ``shingles`` is sorted, so the first value in a range is its minimum. A set
    of up to ``WHOLE_SET`` shingles is its own sample.
    """
    if len(shingles) <= WHOLE_SET:
        return shingles
    ranges = shingles >> np.uint64(64 - SAMPLES.bit_length() + 1)
    return shingles[np.flatnonzero(np.diff(ranges, prepend=np.uint64(SAMPLES)))]


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples: each one flips one of ``SKETCH_BITS`` bits."""
    cells = (mix(samples) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.uint64)


def similarity_margin(size_a, samples_a, size_b, samples_b, flipped, similarity: float) -> np.ndarray:
    """How far two sets may be above ``similarity``, judged from their odd sketches; below 0, they surely miss it.

    ``flipped`` is the population count of the sketches' XOR. It gives the
    number of samples that the two do not share, hence those they share. That
    number is held against what ``similarity`` would give, less five standard
    deviations of the sampling and of the parity collisions. The margin is a
    share of the samples. A whole set can't be held against a sampled one, so
    such pairs pass if their sizes allow.
    """
    whole_a, whole_b = size_a <= WHOLE_SET, size_b <= WHOLE_SET
    union = (size_a + size_b) / (1 + similarity)
    ranges = np.where(whole_a, union, SAMPLES * -np.expm1(-union / SAMPLES))
    wanted = similarity * ranges
    apart = np.maximum(samples_a + samples_b - 2 * wanted, 0)
    parity = (SKETCH_BITS / 4 * np.expm1(4 * apart / SKETCH_BITS) - apart) / 4
    spread = np.sqrt(np.where(whole_a, 0, similarity * (1 - similarity) * ranges) + parity + 0.25)
    share = np.minimum(2 * flipped / SKETCH_BITS, 0.999)
    shared = (samples_a + samples_b + SKETCH_BITS / 2 * np.log1p(-share)) / 2
    margin = np.where(whole_a == whole_b, (shared - wanted + 5 * spread) / ranges, 0)
    return np.where(np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b) - 1e-6, margin, -1)
