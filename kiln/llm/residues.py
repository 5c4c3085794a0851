"""Exact inner products of whole numbers by fast floating-point matrix products.

Numbers are replaced by their remainders modulo several small primes. A product of two such matrices stays below 2^24, where
float32 is exact, and the remainders of the result give back the exact signed number by the Chinese remainder theorem.
"""

from __future__ import annotations

import math

import numpy as np

#: Primes below 256, the largest first. Centred remainders are at most 125, so 1,024 products sum up to less than 2^24.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
WIDTH = 1024


def primes_for(largest: int) -> tuple[int, ...]:
    """The primes needed to tell results from ``-largest`` to ``largest`` apart."""
    for n in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:n]) > 2 * largest:
            return PRIMES[:n]
    raise ValueError(f"inner products of up to {largest} are too large to be exact")


def residues(table: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """``table`` (whole numbers) modulo each prime, from about -p/2 to p/2, as float32."""
    return [((table + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """The exact inner product of each row behind ``a`` with each row behind ``b``, from their residues."""
    total, modulus = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, p in zip(a, b, primes):
        rest = np.zeros(total.shape, np.int64)
        for at in range(0, x.shape[1], WIDTH):
            rest += (x[:, at : at + WIDTH] @ y[:, at : at + WIDTH].T).astype(np.int64)
        # The next digit in mixed radix makes the total right modulo this prime too.
        total += modulus * ((rest - total) * pow(modulus, -1, p) % p)
        modulus *= p
    return np.where(total > modulus // 2, total - modulus, total)
