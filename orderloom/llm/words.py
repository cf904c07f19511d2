"""Word tokenization that strips punctuation, and stop words for the supported languages."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.texts import Texts

# Articles, pronouns, prepositions, conjunctions and auxiliary verbs.
STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all an and any are as at be been but by can did do does each for from
        had has have he her his how i if in into is it its no not of on or our she so than that the
        their then there these they this to was we were what when where which who why will with
        would you your""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen
        einer er es für hat ich im in ist mit nach nicht noch oder sich sie sind und von vor war
        wenn werden wie wir wird zu zum zur""",
    "es": """a al como con de del el ella en es esta este fue ha la las le lo los más no o para
        pero por que se si sin sobre son su sus un una y ya""",
    "fr": """à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais
        ne nous on ou par pas plus pour que qui sa se ses son sont sur un une vous""",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())

_DIGITS = string.digits.encode()
_WORD_BYTES = string.ascii_letters.encode() + _DIGITS + bytes(range(0x80, 0x100))

# UTF-8 (byte prefix, encoded length) pairs for Latin-1 symbols, general punctuation, currency
# symbols and CJK punctuation.
_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe2\x82", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Words:
    """Word tokens: runs of letters and digits, including any period or comma between digits.

    Tokens are dictionary-encoded. `spellings` is the vocabulary, `codes` holds the vocabulary index
    of each token across all texts in order, and `counts` holds the number of tokens per text.
    """

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        texts = Texts.of(column)
        starts, ends = texts.runs(_word_byte_mask(texts))
        words_and_gaps = texts.cut(
            np.append(np.stack([starts, ends], 1), len(texts.data))
        )
        words = words_and_gaps.take(
            np.arange(0, 2 * len(starts), 2)
        ).dictionary_encode()
        return cls(
            _decode_words(words.dictionary),
            words.indices.to_numpy(),
            texts.count_per_text(starts),
        )

    def folded(self) -> pa.Array:
        """Lowercase the vocabulary, replacing ß with ss so that uppercase spellings match."""
        return pc.replace_substring(pc.utf8_lower(self.spellings), "ß", "ss")


def _word_byte_mask(texts: Texts) -> np.ndarray:
    mask = texts.among(_WORD_BYTES)
    is_digit = texts.among(_DIGITS)
    mask[1:-1] |= texts.among(b".,")[1:-1] & is_digit[:-2] & is_digit[2:]
    data = np.frombuffer(texts.data + b"\0", np.uint8)
    for prefix, length in _PUNCTUATION:
        offsets = np.flatnonzero(data == prefix[0])
        offsets = offsets[data[offsets + len(prefix) - 1] == prefix[-1]]
        mask[np.minimum(offsets[:, None] + np.arange(length), len(mask) - 1)] = False
    return mask


def _decode_words(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(list(Texts.of(words)), pa.large_string())
