"""HyperMinHash registers: compact MinHash sketches of hashed sets.

The leading bits of an element's hash pick one of ``REGISTERS`` buckets. A
bucket keeps its smallest remaining hash as a 16-bit register: the number of
leading zeros (6 bits) and the 10 mantissa bits that follow the first one.
Buckets that no element fell into borrow the register of another bucket, in
an order that is fixed for each bucket, so that two sets agree in any register
with a probability of their Jaccard similarity, however small they are.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 128
MANTISSA_BITS = 10
# Four 16-bit registers make one 64-bit band key: two sets of similarity s
# share a band with probability s**4, and one of 32 bands with 1-(1-s**4)**32.
BAND_ROWS = 4
BANDS = REGISTERS // BAND_ROWS

_BUCKET_BITS = REGISTERS.bit_length() - 1
_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
_BORROW = np.argsort(np.random.default_rng(20_11).random((REGISTERS, REGISTERS)), axis=1)
# The chance that different minima share a register: for random minima the
# zeros agree with 1/3 and the mantissas with 2**-10.
COLLISION = 2.0**-MANTISSA_BITS / 3


def registers(hashes: np.ndarray) -> np.ndarray:
    """The registers (uint16) of a non-empty set given as sorted distinct 64-bit hashes."""
    first = np.searchsorted(hashes, _STARTS)
    ends = np.append(first[1:], len(hashes))
    filled = ends > first
    rest = hashes[np.minimum(first, len(hashes) - 1)] << np.uint64(_BUCKET_BITS)
    # frexp gives the position of the leading one; adding 1 keeps a zero rest defined.
    fraction, exponent = np.frexp(rest.astype(np.float64) + 1.0)
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    mantissa = ((fraction * 2.0 - 1.0) * (1 << MANTISSA_BITS)).astype(np.uint16)
    out = (zeros << np.uint16(MANTISSA_BITS)) | np.minimum(mantissa, (1 << MANTISSA_BITS) - 1)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = _BORROW[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (last axis), corrected for chance collisions."""
    equal = (a == b).mean(axis=-1)
    return np.clip((equal - COLLISION) / (1.0 - COLLISION), 0.0, 1.0)
