"""Label normalization for status, payment type, category, city and state.

Comparisons ignore case, accents and trailing spaces. They use a normalized string key rather than a
collation because Spark can hash a plain string, whereas grouping on a collated column sorts every
input row. Composed and decomposed forms share a key, except for Hangul syllables and characters
outside the Basic Multilingual Plane.
"""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Unicode blocks of combining diacritical marks. Script-specific marks, such as Devanagari vowel
# signs or kana voicing marks, distinguish words and are not treated as accents.
_ACCENT = "[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f]"

# Maps each decomposable lowercase or caseless character to its NFD form with accents stripped.
_DECOMPOSED = {
    character: re.sub(_ACCENT, "", unicodedata.normalize("NFD", character))
    for character in map(chr, range(0xC0, 0x10000))
    if unicodedata.decomposition(character)[:1].isalnum()
    and character == character.lower()
}
_SINGLE_CHAR_DECOMPOSITIONS = {
    composed: base for composed, base in _DECOMPOSED.items() if len(base) == 1
}
_MULTI_CHAR_DECOMPOSITIONS = {
    composed: base for composed, base in _DECOMPOSED.items() if len(base) > 1
}

# `translate` only handles one-to-one mappings. For multi-character decompositions, a lookup table
# is appended to the label, and a single regex performs the lookups and strips the accents and the
# table. Java scans a character class linearly, so a range check runs first to skip it for most text.
_LOOKUP_TABLE = "\uffff" + "".join(
    f"{composed}{base};" for composed, base in _MULTI_CHAR_DECOMPOSITIONS.items()
)
_LOOKUP_RANGE_PATTERN = (
    f"[{min(_MULTI_CHAR_DECOMPOSITIONS)}-{max(_MULTI_CHAR_DECOMPOSITIONS)}]"
)
_LOOKUP_KEY_PATTERN = (
    f"(?={_LOOKUP_RANGE_PATTERN})([{''.join(_MULTI_CHAR_DECOMPOSITIONS)}])"
)
_LOOKUP_PATTERN = (
    f"{_LOOKUP_KEY_PATTERN}(?=(?s:.*)\uffff.*?\\1([^;]*))|{_ACCENT}|\uffff[^\uffff]*$"
)


def label_key(label: Column | str) -> Column:
    """Normalize a label to its comparison key, preserving leading spaces and nulls."""
    lowercased = F.lower(F.rtrim(label))
    translated = F.translate(
        lowercased,
        "".join(_SINGLE_CHAR_DECOMPOSITIONS),
        "".join(_SINGLE_CHAR_DECOMPOSITIONS.values()),
    )
    lookup_table = F.when(
        F.rlike(label, F.lit(_LOOKUP_RANGE_PATTERN)), _LOOKUP_TABLE
    ).otherwise(_LOOKUP_TABLE[0])
    decomposed = F.regexp_replace(
        F.concat(translated, lookup_table), _LOOKUP_PATTERN, "$2"
    )
    return F.when(F.octet_length(label) == F.length(label), lowercased).otherwise(
        decomposed
    )


def label_key_sql(label: str) -> str:
    """Build the Spark SQL expression equivalent to `label_key`."""
    lowercased = f"lower(rtrim({label}))"
    translated = f"translate({lowercased}, r'{''.join(_SINGLE_CHAR_DECOMPOSITIONS)}', r'{''.join(_SINGLE_CHAR_DECOMPOSITIONS.values())}')"
    lookup_table = f"if({label} RLIKE r'{_LOOKUP_RANGE_PATTERN}', r'{_LOOKUP_TABLE}', r'{_LOOKUP_TABLE[0]}')"
    decomposed = (
        f"regexp_replace({translated} || {lookup_table}, r'{_LOOKUP_PATTERN}', '$2')"
    )
    return f"if(octet_length({label}) = length({label}), {lowercased}, {decomposed})"


def matches_label(label: Column, *keys: str) -> Column:
    """Check whether `label` matches any of `keys`, trying an exact match before normalizing."""
    return label.isin(*keys) | label_key(label).isin(
        *[label_key(F.lit(key)) for key in keys]
    )


def or_unknown(label: Column | str, blank_as_unknown: bool = False) -> Column:
    """Replace null labels with 'unknown', as well as blank ones if `blank_as_unknown` is set."""
    if blank_as_unknown:
        return F.when(F.trim(label) != "", F.coalesce(label)).otherwise(UNKNOWN)
    return F.coalesce(label, F.lit(UNKNOWN))
