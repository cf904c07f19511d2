"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark functions.

This is an alternating Feistel network with symbol-wise addition, following Bellare, Rogaway and
Spies, "The FFX Mode of Operation for Format-Preserving Encryption" (2010). The symbols at even and
odd indices form its two halves. Each round hashes the key and one half with SHA-256 and adds the
result to the other half, modulo each symbol's radix. This preserves the format and is invertible.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.expressions import let

ROUNDS = 10


@dataclass(frozen=True)
class Cipher:
    secret: str = field(repr=False)
    backwards: bool = False

    @classmethod
    def keyed(cls, key: str, backwards: bool = False) -> Self:
        if not key:
            raise ValueError("pseudonyms need a key")
        return cls(hashlib.sha256(key.encode()).hexdigest(), backwards)

    def permute(self, tweak: str, symbols: Column, radices: Column | int) -> Column:
        """Encrypt or decrypt an integer array within its radices. `tweak` separates domains."""
        if isinstance(radices, int):
            return self._rounds(tweak, symbols, lambda _: F.lit(radices))
        return let(
            radices, lambda bound: self._rounds(tweak, symbols, lambda i: bound[i])
        )

    def _rounds(
        self, tweak: str, symbols: Column, radix: Callable[[Column], Column]
    ) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_target_half(i: Column) -> Column:
                return i % 2 == round_number % 2

            def shift_symbol(symbol: Column, i: Column, half: Column) -> Column:
                message = F.concat_ws(
                    "|", F.lit(f"{self.secret}|{tweak}"), round_number, i, half
                )
                offset = F.conv(F.substring(F.sha2(message, 256), 1, 14), 16, 10).cast(
                    "long"
                )
                shifted = F.pmod(
                    symbol - offset if self.backwards else symbol + offset, radix(i)
                )
                return F.when(is_target_half(i), shifted).otherwise(symbol)

            source_half = F.transform(
                state, lambda symbol, i: F.when(~is_target_half(i), symbol)
            )
            return let(
                F.array_join(source_half.cast("array<string>"), ",", "_"),
                lambda half: F.transform(
                    state, lambda symbol, i: shift_symbol(symbol, i, half)
                ),
            )

        round_numbers = sorted(range(ROUNDS), reverse=self.backwards)
        return F.aggregate(
            F.lit(round_numbers), symbols.cast("array<long>"), apply_round
        )
