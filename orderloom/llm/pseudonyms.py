"""Replace PII such as personal numbers, dates and addresses with format-preserving pseudonyms.

A pseudonym is a keyed permutation of the value, so the mapping is consistent across documents and
collision-free, without a lookup table or a shuffle. Anyone with the key can reverse it. Only
built-in Spark functions are used; no Python runs on executors.

| Kind   | Validation                                | Preserved in the pseudonym                |
|--------|-------------------------------------------|-------------------------------------------|
| email  | has a local part and a domain             | punctuation, case, top-level domain       |
| secret | 32 to 128 hex digits in a single case     | positions of letters and digits           |
| iban   | remainder modulo 97 is 1                  | country code, check digit validity        |
| ipv4   | four octets up to 255                     | number of digits in each octet            |
| date   | valid date from 1900 to 2099              | format, validity                          |
| ssn    | valid area, group and serial              | validity of area, group and serial        |
| card   | 13 to 19 Luhn-valid digits, or any 16     | first digit, Luhn check result            |
| phone  | 8 to 15 digits in a phone number format   | punctuation, first digit after a plus     |

16-digit numbers that fail the Luhn check are replaced too, since a mistyped card is still PII.
Slash-separated dates are parsed month first, unless that number is above 12. A date such as
25/12/2020 maps to another with a day above 12, so its pseudonym is not consistent with that of the
same date in other formats.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import let
from orderloom.llm.feistel import Cipher

_FIRST_DAY = date(1900, 1, 1)
# Encodes the 73,049 days from 1900 to 2099 as a two-digit mixed-radix number.
_DAY_RADICES = (17, 4297)
_DATE_LAYOUTS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
}
_YEARS = 200
# Encodes the 49 leap years in that range as a two-digit base-7 number.
_LEAP_RADIX = 7
# Dates in a non-leap year whose day cannot be parsed as a month, from "13/01" to "31/12".
_LATE_DAYS = [
    f"{day:%d/%m}"
    for day in (_FIRST_DAY + timedelta(n) for n in range(365))
    if day.day > 12
]
# Countries whose IBANs end in a full group of four, keyed by the number of groups after the first.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. `pattern` matches candidates; `pseudonym` returns null for invalid ones."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def _extract_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, in order."""
    segments = F.split(value, r"\d")
    return _interleave(segments, digits.cast("array<string>"))


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _encrypt_alphanumeric(
    value: Column, cipher: Cipher, tweak: str, letters: int = 26
) -> Column:
    """Encrypt digits to digits and letters to letters, preserving case and other characters."""

    def encode_character(character: Column) -> Column:
        code = F.ascii(character)
        alphabet = F.struct(code.alias("first"), F.lit(1).alias("radix"))
        for first, radix in ((ord("0"), 10), (ord("a"), letters), (ord("A"), letters)):
            char_class = F.struct(
                F.lit(first).alias("first"), F.lit(radix).alias("radix")
            )
            alphabet = F.when(
                code.between(first, first + radix - 1), char_class
            ).otherwise(alphabet)
        return let(
            alphabet,
            lambda matched: matched.withField("symbol", code - matched["first"]),
        )

    def encrypt(encoded: Column) -> Column:
        symbols = cipher.permute(tweak, encoded["symbol"], encoded["radix"])
        return F.array_join(
            F.zip_with(encoded["first"], symbols, lambda a, b: F.char(a + b)), ""
        )

    return let(F.transform(_extract_characters(value), encode_character), encrypt)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    tld = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(_encrypt_alphanumeric(prefix, cipher, "email"), tld)


def _pseudonymize_secret(value: Column, cipher: Cipher) -> Column:
    return _encrypt_alphanumeric(value, cipher, "secret", letters=6)


def _modulo_97(value: Column) -> Column:
    """Read the letters and digits as one number (A = 10, Z = 35) and return it modulo 97."""
    numbers = F.transform(
        F.regexp_extract_all(value, F.lit(r"\w"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _modulo_97(F.concat(account, country, F.lit("00")))
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return F.when(
        build_iban(account) == value,
        let(_encrypt_alphanumeric(account, cipher, "iban"), build_iban),
    )


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    octets = F.split(value, r"\.")
    minimums = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    symbols = F.zip_with(
        octets.cast("array<int>"), minimums, lambda octet, low: octet - low
    )
    encrypted = F.zip_with(
        cipher.permute("ipv4", symbols, radices), minimums, lambda a, b: a + b
    )
    return F.array_join(encrypted.cast("array<string>"), ".")


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date, mapping it to the same replacement date in every format."""
    num_blocks, block_days = _DAY_RADICES

    def parse_and_encrypt(fmt: Column) -> Column:
        def get_field(letters: str) -> Column:
            return F.substring(value, F.instr(fmt, letters), len(letters)).cast("int")

        day = F.concat_ws(
            "-", get_field("yyyy"), get_field("MM"), get_field("dd")
        ).try_cast("date")
        return let(
            F.datediff(day, F.lit(_FIRST_DAY)), lambda offset: encrypt_day(offset, fmt)
        )

    def encrypt_day(offset: Column, fmt: Column) -> Column:
        symbols = F.array(F.floor(offset / block_days), offset % block_days)
        day = let(
            cipher.permute("date", symbols, F.lit(list(_DAY_RADICES))),
            lambda enc: F.date_add(
                F.lit(_FIRST_DAY), (enc[0] * block_days + enc[1]).cast("int")
            ),
        )
        formatted = let(
            F.split(day.cast("string"), "-"), lambda parts: format_date(fmt, parts)
        )
        return F.when(offset.between(0, num_blocks * block_days - 1), formatted)

    def format_date(fmt: Column, parts: Column) -> Column:
        for i, letters in enumerate(("yyyy", "MM", "dd")):
            fmt = F.replace(fmt, F.lit(letters), parts[i])
        return fmt

    formats = [
        F.when(value.rlike(pattern), fmt) for pattern, fmt in _DATE_LAYOUTS.items()
    ]
    return let(F.coalesce(*formats), parse_and_encrypt)


def _pseudonymize_day_first_date(value: Column, cipher: Cipher) -> Column:
    """Permute the day and year together. 29 February maps to another leap year."""
    days = F.split(F.lit(" ".join(_LATE_DAYS)), " ")
    day = F.substring(value, 1, 5)
    year = F.substring(value, 7, 4).cast("int") - _FIRST_DAY.year
    day_index = F.array_position(days, day) - 1
    leap_index = F.floor(year / 4) - 1

    def format_date(day: Column, year: Column) -> Column:
        return F.concat_ws("/", day, year + _FIRST_DAY.year)

    regular_day = let(
        cipher.permute(
            "day first", F.array(day_index, year), F.lit([len(_LATE_DAYS), _YEARS])
        ),
        lambda enc: format_date(F.get(days, enc[0].cast("int")), enc[1]),
    )
    leap_symbols = F.array(F.floor(leap_index / _LEAP_RADIX), leap_index % _LEAP_RADIX)
    leap_day = let(
        cipher.permute("leap day", leap_symbols, _LEAP_RADIX),
        lambda enc: format_date(day, 4 * (enc[0] * _LEAP_RADIX + enc[1] + 1)),
    )
    is_leap_day = (day == "29/02") & (year % 4 == 0) & (year > 0)
    encrypted = F.when(day_index >= 0, regular_day).when(is_leap_day, leap_day)
    return F.when(year.between(0, _YEARS - 1), encrypted)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Map a valid SSN to another: area 001 to 899 except 666, with nonzero group and serial."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    formatted = let(
        cipher.permute("ssn", symbols, F.lit([898, 99, 9999])),
        lambda enc: F.format_string(
            "%03d-%02d-%04d",
            enc[0] + 1 + (enc[0] >= 665).cast("int"),
            enc[1] + 1,
            enc[2] + 1,
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), formatted
    )


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(weighted, F.lit(0).cast("long"), lambda acc, x: acc + x) % 10


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    def encrypt_digits(digits: Column) -> Column:
        count = F.size(digits)
        remainder = _luhn_remainder(digits)

        def append_check_digit(body: Column) -> Column:
            delta = remainder - _luhn_remainder(
                F.array_append(body, F.lit(0).cast("long"))
            )
            return F.array_append(body, F.pmod(delta, F.lit(10)))

        middle = cipher.permute("card", F.slice(digits, 2, count - 2), 10)
        number = let(F.concat(F.slice(digits, 1, 1), middle), append_check_digit)
        return F.when((remainder == 0) | (count == 16), _replace_digits(value, number))

    return let(_extract_digits(value), encrypt_digits)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    def encrypt_digits(digits: Column) -> Column:
        prefix_length = value.startswith("+").cast("int")
        number = cipher.permute(
            "phone", F.slice(digits, prefix_length + 1, F.size(digits)), 10
        )
        formatted = _replace_digits(
            value, F.concat(F.slice(digits, 1, prefix_length), number)
        )
        return F.when(F.size(digits).between(8, 15), formatted)

    return let(_extract_digits(value), encrypt_digits)


EMAIL = PiiKind(
    "email",
    r"[\w%+-][\w.%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    _pseudonymize_email,
)
SECRET = PiiKind("secret", r"[\da-f]{32,128}|[\dA-F]{32,128}", _pseudonymize_secret)
IBAN = PiiKind(
    "iban",
    "".join(
        rf"(?:{codes})\d\d(?: [A-Z\d]{{4}}){{{n}}}|"
        for n, codes in _IBAN_GROUPS.items()
    )
    + r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    _pseudonymize_iban,
)
IPV4 = PiiKind(
    "ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _pseudonymize_ipv4
)
DAY_FIRST_DATE = PiiKind(
    "date", r"(?:1[3-9]|2\d|3[01])/\d\d/\d{4}", _pseudonymize_day_first_date
)
DATE = PiiKind("date", "|".join(_DATE_LAYOUTS), _pseudonymize_date)
SSN = PiiKind("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn)
CARD = PiiKind(
    "card",
    r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    _pseudonymize_card,
)
PHONE = PiiKind(
    "phone",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+\d(?:[ .-]?\(?\d\)?){6,13}\d",
    _pseudonymize_phone,
)
PII_KINDS = (EMAIL, SECRET, IBAN, IPV4, DAY_FIRST_DATE, DATE, SSN, CARD, PHONE)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text`, and the replaced kinds in order as `pii_kinds`.

    Text length and all other content are preserved, regardless of text size. A null text stays
    null and has no kinds. Rows are processed independently, so null ids and duplicate rows pass
    through.
    """
    # Using a generator evaluates the struct once, no matter how many of its fields are read.
    return docs.select(
        "doc_id", F.inline(F.array(pseudonymize_text(F.col("text"), key, kinds)))
    )


def pseudonymize_text(
    text: Column, key: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> Column:
    """Return a struct of the pseudonymized `text` and the replaced `pii_kinds`.

    Query plans expose a key digest that is as sensitive as the key, so protect event logs too.
    """
    return _replace_pii(text.cast("string"), Cipher.keyed(key), kinds)


def restore_text(
    text: Column, key: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> Column:
    """Reverse `pseudonymize_text`, given its output text and the same key and kinds."""
    return _replace_pii(text.cast("string"), Cipher.keyed(key, backwards=True), kinds)[
        "text"
    ]


def _replace_pii(text: Column, cipher: Cipher, kinds: Sequence[PiiKind]) -> Column:
    any_kind = "|".join(f"(?:{kind.pattern})" for kind in kinds)
    # Don't match inside a longer word, but allow a time after a date, as in 2024-02-29T08:15.
    pii_regex = (
        rf"(?<![A-Za-z\d])(?:{any_kind})(?:(?![A-Za-z\d])|(?<=-\d\d-\d\d)(?=T\d\d:))"
    )

    def replace_match(value: Column) -> Column:
        result = F.struct(
            F.lit(None).cast("string").alias("kind"), value.alias("value")
        )
        for kind in reversed(kinds):
            replacement = let(
                kind.pseudonym(value, cipher), partial(_build_replacement, kind, value)
            )
            result = F.when(
                value.rlike(f"^(?:{kind.pattern})$"), replacement
            ).otherwise(result)
        return result

    def rebuild_text(replacements: Column) -> Column:
        rewritten = _interleave(F.split(text, pii_regex), replacements["value"])
        return F.struct(
            F.when(F.size(replacements) > 0, rewritten).otherwise(text).alias("text"),
            F.array_compact(replacements["kind"]).alias("pii_kinds"),
        )

    # Prefilter with a much cheaper regex, since most texts contain neither a digit nor an "@".
    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pii_regex), 0)
    )
    return let(
        F.transform(
            F.coalesce(matches, F.array().cast("array<string>")), replace_match
        ),
        rebuild_text,
    )


def _build_replacement(kind: PiiKind, value: Column, pseudonym: Column) -> Column:
    return F.struct(
        F.when(pseudonym.isNotNull(), kind.name).alias("kind"),
        F.coalesce(pseudonym, value).alias("value"),
    )
