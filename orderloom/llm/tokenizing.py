"""Tokenization with the `tokenizers` library, caching token ids per distinct word.

Byte-level BPE never merges across pre-tokenizer boundaries, so text can be split at a subset of
those boundaries and the token ids of the pieces concatenated. Most pieces are cache hits, making
this several times faster than encoding whole texts while producing the same ids.
"""

import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderloom.llm.arrays import lengths_to_offsets, concat_ranges
from orderloom.llm.texts import Texts

# Per-worker cache capacity in token ids: about 700,000 pieces, or 100 MB.
MAX_CACHED_IDS = 3_000_000

# UTF-8 leading bytes of characters that cannot be whitespace.
_VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_WORD_TERMINATORS = b'\n!"#$%&()*,.:;?'
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]

# Covers every type of split, to check that piecewise and whole-text encoding give the same ids.
_PROBE_TEXT = (
    "It's  naïve, isn't it?\n\n Größe: 1,024 (MB);\tÉTÉ... 東京   end\nOf the Line! "
)


class Encoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    Falls back to encoding whole texts if splitting into words changes the tokenizer's output.
    """

    def __init__(self, path: str, remembered_ids: int = MAX_CACHED_IDS) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_ids = remembered_ids
        self._spelling, self._is_plain_word = self._letter_spellings()
        self._slots: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
        self._reused = np.zeros(0, bool)
        piecewise_ids, _ = self._by_piece(Texts.of(pa.array([_PROBE_TEXT])))
        self._can_cut = piecewise_ids.tolist() == self._whole(_PROBE_TEXT)

    def encode(self, column: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, including `eos_id` after each text."""
        texts = Texts.of(column)
        ids, counts = (
            self._by_piece(texts)
            if self._can_cut
            else _flatten_ids([*map(self._whole, texts)])
        )
        return np.insert(ids, np.cumsum(counts), eos_id), counts + 1

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_piece(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        boundaries = _piece_boundaries(texts)
        pieces = texts.cut(boundaries).dictionary_encode()
        slots = self._slots_of(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[codes]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return self._ids[concat_ranges(starts[codes], lengths)], np.diff(token_offsets)

    def _slots_of(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each piece, encoding and caching any misses."""
        if len(self._ids) > self._remembered_ids:
            self._forget_rare_pieces()
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        self._reused[slots[slots >= 0]] = True
        misses = np.flatnonzero(slots < 0)
        ids, counts = _flatten_ids(self._encode_pieces(pieces[misses]))
        slots[misses] = len(self._slots) + np.arange(len(misses))
        self._slots.update(zip(pieces[misses], slots[misses].tolist(), strict=True))
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(counts))
        self._ids = np.append(self._ids, ids)
        self._reused = np.append(self._reused, np.zeros(len(misses), bool))
        return slots

    def _forget_rare_pieces(self) -> None:
        """Evict pieces not reused since the last eviction and trim to at most half of capacity."""
        retained = np.flatnonzero(self._reused)
        counts = np.diff(self._offsets)[retained]
        within_budget = np.cumsum(counts) <= self._remembered_ids // 2
        retained, counts = retained[within_budget], counts[within_budget]
        pieces = list(self._slots)
        self._slots = {
            pieces[old_slot]: slot for slot, old_slot in enumerate(retained.tolist())
        }
        self._ids = self._ids[concat_ranges(self._offsets[retained], counts)]
        self._offsets, self._reused = lengths_to_offsets(counts), np.zeros(
            len(retained), bool
        )

    def _encode_pieces(self, pieces: np.ndarray) -> list[list[int]]:
        """Encode pieces, passing Latin-letter words directly to the model to skip most overhead."""
        tokenize = self._tokenizer.model.tokenize
        is_plain_word = self._is_plain_word
        return [
            (
                [token.id for token in tokenize(text.translate(self._spelling))]
                if is_plain_word(text := piece.decode(errors="replace"))
                else self._whole(text)
            )
            for piece in pieces
        ]

    def _letter_spellings(self) -> tuple[dict[int, str], Callable[[str], object]]:
        """Build a translation table and a matcher for the words it covers.

        The table maps letters and a leading space to their normalized, pre-tokenized forms.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        char_map = {
            letter: "".join(preprocess(letter))
            for letter in _LATIN_LETTERS
            if len(preprocess(f"a{letter}a")) == 1
        }
        word_pattern = re.compile(f" ?[{''.join(char_map)}]+" if char_map else "(?!)")
        char_map[" "] = "".join(preprocess(" a")).removesuffix("".join(preprocess("a")))
        return str.maketrans(char_map), word_pattern.fullmatch


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return this worker's encoder, reusing its token cache across tasks."""
    return Encoder(path)


def _piece_boundaries(texts: Texts) -> np.ndarray:
    """Return split offsets: before a word's leading space and before punctuation after a letter."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = texts.among(b" ")[:-1] & texts.among(_VISIBLE_BYTES)[1:]
    is_boundary[1:-1] |= (
        texts.among(string.ascii_letters.encode())[:-1]
        & texts.among(_WORD_TERMINATORS)[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, counts.sum()), counts
