"""Exact integer matrix products at the speed of floating-point BLAS.

A double represents every integer up to 2^53 exactly. Integers are therefore split into limbs narrow
enough that the dot product of two rows of limbs stays below that limit, regardless of BLAS
summation order. The products of all limb pairs are then shifted into place and summed as integers.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

EXACT_DOUBLE_BITS = 53
INT64_BITS = 63


class Limbs(NamedTuple):
    """An integer matrix represented as the sum of `digits[i] * 2 ** (i * bits)`.

    Attributes:
        digits: Matrices of doubles that hold integers below 2 ** `bits` in magnitude.
        magnitude_bits: Bit length of the largest absolute value in the matrix.
    """

    digits: list[np.ndarray]
    bits: int
    magnitude_bits: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Limbs":
        """Split a matrix of integer-valued doubles or arbitrary-size integers into limbs."""
        bits = limb_bits(matrix.shape[1])
        remaining, signs = np.abs(matrix), np.where(matrix < 0, -1.0, 1.0)
        magnitude_bits = int(remaining.max(initial=0)).bit_length()
        digits = []
        for _ in range(bits, magnitude_bits, bits):
            digits.append(remaining % 2**bits)
            remaining = remaining // 2**bits
        signed_digits = [
            signs * digit.astype(np.float64) for digit in (*digits, remaining)
        ]
        return cls(signed_digits, bits, magnitude_bits)


def limb_bits(dim: int) -> int:
    """Return the largest limb width in bits for which `dim` products sum to less than 2^53."""
    return (EXACT_DOUBLE_BITS - (dim - 1).bit_length()) // 2


def squared_distances(queries: Limbs, candidates: Limbs) -> np.ndarray:
    """Compute exact pairwise squared distances between `queries` and `candidates`.

    The result is int64, or an object array of Python integers if int64 could overflow.
    """
    dim = queries.digits[0].shape[1]
    required_bits = (
        2 * (max(queries.magnitude_bits, candidates.magnitude_bits) + 1)
        + (dim - 1).bit_length()
    )
    dtype = np.int64 if required_bits <= INT64_BITS else object

    def sum_limb_products(left: Limbs, right: Limbs, multiply) -> np.ndarray:
        return sum(
            multiply(a, b).astype(np.int64).astype(dtype, copy=False)
            << (i + j) * left.bits
            for (i, a), (j, b) in product(
                enumerate(left.digits), enumerate(right.digits)
            )
        )

    query_sq_norms, candidate_sq_norms = (
        sum_limb_products(limbs, limbs, np.vecdot) for limbs in (queries, candidates)
    )
    return (
        query_sq_norms[:, None]
        + candidate_sq_norms
        - 2 * sum_limb_products(queries, candidates, lambda a, b: a @ b.T)
    )


def find_nearest(queries: Limbs, candidates: Limbs) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest candidate index and squared distance. Ties go to the first."""
    distances = squared_distances(queries, candidates)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]
