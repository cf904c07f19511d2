"""Text templates that replace numbers, units and names with typed slots."""

from dataclasses import dataclass
from enum import IntEnum
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    mix_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
    window_hashes,
)
from orderloom.llm.texts import Texts
from orderloom.llm.words import STOP_WORDS, Words


class Slot(IntEnum):
    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


# English number words, and units of length, mass, volume, time, money and speed.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion""".split()
)
UNITS = frozenset(
    """mm cm m km inch inches foot feet ft yard yards mile miles meter meters metre metres
    centimeters centimetres kilometer kilometers kilometre kilometres mg g kg gram grams kilogram
    kilograms ounce ounces oz pound pounds lb lbs ton tons tonnes ml l liter liters litre litres
    cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month
    months year years cent cents dollar dollars euro euros yen rupees percent degrees mph""".split()
)


@dataclass(frozen=True)
class Templates:
    """The case-insensitive hash and slot type of each word in a batch of texts.

    Any capitalized word other than a stop word is treated as a name, regardless of position. This
    includes some sentence-initial words, but affects both sides of a comparison equally. A unit is
    recognized only directly after a number.
    """

    values: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        words = Words.of(column)
        lowercased = words.folded()
        offsets = lengths_to_offsets(words.counts)
        terms = Texts.of(lowercased)

        def is_in(vocabulary: frozenset[str]) -> np.ndarray:
            return np.asarray(
                pc.is_in(lowercased, pa.array(vocabulary, pa.large_string()))
            )

        is_number = terms.among(b"0123456789")[terms.offsets[:-1]] | is_in(NUMBER_WORDS)
        is_name = np.asarray(pc.utf8_is_title(words.spellings)) & ~is_in(STOP_WORDS)
        slots = np.where(is_number, Slot.NUMBER, is_name * Slot.NAME).astype(np.int8)[
            words.codes
        ]
        after_number = np.setdiff1d(np.flatnonzero(slots == Slot.NUMBER) + 1, offsets)
        slots[after_number[is_in(UNITS)[words.codes[after_number]]]] = Slot.UNIT
        return cls(terms.hashes()[words.codes], slots, offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of each n-gram of `width` words within a text.

        Every n-gram gets a literal hash. N-grams with slots also get a template hash, unless slots
        make up more than half of the words, as in a numeric table.
        """
        starts = np.arange(len(self.values))
        starts = starts[
            starts + width
            <= self.offsets[1:][lengths_to_run_ids(np.diff(self.offsets))]
        ]
        cumulative_slots = lengths_to_offsets(self.slots != Slot.NONE)
        slot_counts = cumulative_slots[starts + width] - cumulative_slots[starts]
        template_starts = starts[(slot_counts > 0) & (2 * slot_counts <= width)]
        placeholders = mix_hashes(np.arange(len(Slot)))[self.slots]
        canonical = np.where(self.slots == Slot.NONE, self.values, placeholders)
        literal_hashes = window_hashes(self.values, width)[starts]
        template_hashes = window_hashes(canonical, width)[template_starts]
        return np.append(literal_hashes, template_hashes), np.append(
            starts, template_starts
        )
