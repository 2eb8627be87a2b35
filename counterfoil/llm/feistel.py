"""A keyed permutation of an arbitrary integer range, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). The round function is keyed BLAKE2b.
"""

import hashlib
from collections.abc import Sequence
from math import prod

_FEISTEL_ROUNDS = 10

# Each half must fit into one digest.
_MAX_BITS = 1024


class FeistelCipher:
    """A cipher with a separate permutation per ``tweak`` and domain size, so different value types don't share one.

    To decrypt, use the same secret with ``inverse=True``.
    """

    def __init__(self, secret: str, inverse: bool = False):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).digest()
        self._steps = sorted(range(_FEISTEL_ROUNDS), reverse=inverse)

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map a value to its permuted value in ``range(domain_size)``."""
        if not 0 <= value < domain_size <= 1 << _MAX_BITS:
            raise ValueError(
                "the value lies outside the domain, or the domain is too large"
            )
        half_bits = (domain_size.bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        base_hasher = hashlib.blake2b(f"{tweak}:{domain_size}:".encode(), key=self._key)
        while True:
            halves = [value >> half_bits, value & mask]
            for round_no in self._steps:
                hasher = base_hasher.copy()
                hasher.update(b"%d:%d" % (round_no, halves[1 - round_no % 2]))
                halves[round_no % 2] ^= int.from_bytes(hasher.digest()) & mask
            value = halves[0] << half_bits | halves[1]
            if value < domain_size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Encrypt a sequence while preserving its format: each output symbol comes from that position's alphabet."""
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        rank = self.permute(rank, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
