"""Keyed permutations of any finite range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations keyed by ``secret``. Each ``tweak`` and domain size selects an independent permutation."""

    secret: bytes
    inverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to its image under the permutation of ``range(domain_size)``."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.secret).digest() + f"{tweak}/{domain_size}/".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}/{half}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        # The network permutes modulus**2 values, which can slightly exceed the domain. Cycle walking permutes
        # out-of-range results again, which keeps the mapping bijective.
        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_symbols(
        self,
        symbols: Sequence[str],
        alphabets: Sequence[Sequence[str]],
        tweak: str,
        validator: Callable[[str], object] = bool,
    ) -> list[str]:
        """Replace each symbol with one from its own alphabet, so that every output depends on all input symbols.

        The output passes ``validator`` if and only if the input does.
        """
        domain_size = math.prod(map(len, alphabets))
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = rank = self.permute(rank, domain_size, tweak)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, symbol_index = divmod(quotient, len(alphabet))
                permuted.insert(0, alphabet[symbol_index])
            if bool(validator("".join(permuted))) == bool(validator("".join(symbols))):
                return permuted
