"""Deterministic pseudo-random column values.

``rand(seed)`` depends on how rows are partitioned. These values are hashes of the seed, a label and
the row key, so they are stable across repartitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, lpad, pmod, xxhash64

_MIXING_ROUNDS = 4


@dataclass(frozen=True, eq=False)
class KeyedRandom:
    """Random value generator keyed by row. Different labels produce independent values."""

    seed: int
    key: Column

    def integer(self, label: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        return pmod(self._hash(label, self.key), lit(high - low + 1)) + low

    def choice(self, label: str, values: Sequence) -> Column:
        """Return one of ``values``, chosen uniformly at random."""
        return lit(list(values))[self.integer(label, 0, len(values) - 1)]

    def coin(self, label: str) -> Column:
        """Return a boolean that is true with probability 0.5."""
        return self.integer(label, 0, 1) == 1

    def unique_digits(self, label: str, num_digits: int) -> Column:
        """Return a fixed-length digit string, unique across ``10 ** num_digits`` consecutive keys.

        The key goes through a Feistel network, which is a permutation for any hash function.
        """
        if num_digits % 2:
            raise ValueError("the number of digits must be even")
        modulus = 10 ** (num_digits // 2)
        left = pmod(floor(self.key / modulus), lit(modulus))
        right = pmod(self.key, lit(modulus))
        for round_index in range(_MIXING_ROUNDS):
            offset = pmod(self._hash(f"{label}:{round_index}", right), lit(modulus))
            left, right = right, (left + offset) % modulus
        return lpad((left * modulus + right).cast("string"), num_digits, "0")

    def _hash(self, label: str, value: Column) -> Column:
        return xxhash64(lit(f"{self.seed}:{label}"), value)
