"""PII formats: Spark SQL expressions to detect and validate each type, encode it as numbers and decode it again."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from liftwatch.llm.texts import literal

# The 73,049 days in the years 1900 to 2099, factored into two radices.
_FIRST_DAY = "DATE'1900-01-01'"
_DAY_RADICES = (17, 4297)

# Character ranges (first and last) for digits and the Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Devanagari,
# Thai, Georgian, Japanese, Chinese and Korean alphabets. Non-contiguous alphabets are split into two ranges.
ALPHABETS = (
    "09 AZ az ΑΡ ΣΩ αω АЯ ая ԱՖ աֆ את ءغ في अह กฮ აჰ ぁゖ ァヺ 一龥 가힣".split()
)

# Letter classes for scripts that put no spaces around a foreign word, such as Thai and Chinese, and for all others.
_UNSPACED_BLOCKS = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{10FFFF}"
_UNSPACED, _SPACED = (
    rf"[\p{{L}}\p{{M}}&&[{negation}{_UNSPACED_BLOCKS}]]" for negation in ("", "^")
)


class Format(NamedTuple):
    """A PII type, defined by a regular expression and SQL expressions over the matched ``value``.

    ``read`` encodes the value as numbers, and ``radices`` gives their bounds. ``write`` builds a value from the
    permuted ``numbers``. If the pattern also matches trailing context, ``own`` extracts just the value from the match.
    """

    pattern: str
    valid: str
    read: str
    radices: str
    write: str
    own: str = "value"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``name`` bound to ``value``, so ``value`` is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _fill_slots(replacements: str, slot_pattern: str = "[0-9]") -> str:
    """Build SQL that replaces the value's last characters matching ``slot_pattern`` with ``replacements``, in order."""
    replacement = (
        f"element_at(symbols, -regexp_count(substr(value, at + 1), '{slot_pattern}'))"
    )
    characters = f"transform(split(value, ''), (old, at) -> IF(old RLIKE '{slot_pattern}', nvl(try_{replacement}, old), old))"
    return let("symbols", f"split({replacements}, '')", f"array_join({characters}, '')")


def _character_codec(
    text: str, alphabets: Sequence[str] = ("09", "AZ")
) -> tuple[str, str, str]:
    """Build ``read``, ``radices`` and ``write`` SQL that keeps characters in their alphabet and preserves the rest."""

    def map_characters(match_template: str, default: str) -> str:
        cases = (
            f"WHEN ascii(symbol) BETWEEN {first} AND {last} THEN {match_template.format(first=first, size=last - first + 1)}"
            for first, last in (map(ord, alphabet) for alphabet in alphabets)
        )
        return f"transform(split({text}, ''), symbol -> CASE {' '.join(cases)} ELSE {default} END)"

    character = "decode(unhex(lpad(hex(first + number), 8, '0')), 'UTF-32')"
    decoded = f"zip_with({map_characters('{first}', 'ascii(symbol)')}, numbers, (first, number) -> {character})"
    return (
        map_characters("ascii(symbol) - {first}", "0"),
        map_characters("{size}", "1"),
        f"array_join({decoded}, '')",
    )


def _labelled_format(pattern: str, prefix_pattern: str, suffix: str = "''") -> Format:
    """Build an always-valid format that permutes only the text between ``prefix_pattern`` and ``suffix``."""
    prefix = f"regexp_extract(value, {literal('^' + prefix_pattern)}, 0)"
    payload = (
        f"substr(left(value, length(value) - length({suffix})), length({prefix}) + 1)"
    )
    read, radices, permuted = _character_codec(payload, ALPHABETS)
    return Format(pattern, "true", read, radices, f"{prefix} || {permuted} || {suffix}")


def _card_format() -> Format:
    """Build the format for Luhn-valid payment card numbers, preserving the first two digits (the card network).

    No card starts with 20, so a year preceding a card number is not mistaken for its first group.
    """

    def compute_check_digit(digits: str) -> str:
        weight_digit = "(digit, at) -> int(IF(at % 2 = 0, translate(digit, '0123456789', '0246813579'), digit))"
        return f"string(pmod(-aggregate(transform(split(reverse({digits}), ''), {weight_digit}), 0, (a, b) -> a + b), 10))"

    payload = _extract_digits("left(value, length(value) - 1)")
    read, radices, permuted = _character_codec(f"substr({payload}, 3)")
    return Format(
        r"(?<!\d[.,])(?!20\d\d[ -])[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        f"{compute_check_digit(payload)} = right(value, 1)",
        read,
        radices,
        _fill_slots(
            let(
                "payload",
                f"left(value, 2) || {permuted}",
                f"payload || {compute_check_digit('payload')}",
            )
        ),
    )


def _iban_format() -> Format:
    """Build the format for IBANs with valid check digits, preserving the country code."""

    def compute_check_digits(account: str) -> str:
        mod97_step = "(rest, symbol) -> (rest * IF(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97"
        return f"lpad(string(98 - aggregate(split({account} || left(value, 2) || '00', ''), 0, {mod97_step})), 2, '0')"

    account = "replace(substr(value, 5), ' ', '')"
    read, radices, permuted = _character_codec(account)
    return Format(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        f"length({account}) BETWEEN 11 AND 30 AND {compute_check_digits(account)} = substr(value, 3, 2)",
        read,
        radices,
        _fill_slots(
            let("account", permuted, f"{compute_check_digits('account')} || account"),
            "[0-9A-Z]",
        ),
    )


def _date_format() -> Format:
    """Build the format for valid dates from 1900 to 2099. A date gets the same pseudonym in all three notations."""
    date_pattern = "CASE substr(value, 3, 1) WHEN '.' THEN 'dd.MM.yyyy' WHEN '/' THEN 'MM/dd/yyyy' ELSE 'yyyy-MM-dd' END"
    days = f"datediff(try_to_date(left(value, 10), {date_pattern}), {_FIRST_DAY})"
    radix = _DAY_RADICES[0]
    return Format(
        r"(?:19|20)\d\d-\d\d-\d\d(?:T\d\d)?|(?:\d\d\.\d\d\.|\d\d/\d\d/)(?:19|20)\d\d",
        f"{days} IS NOT NULL",
        let("days", days, f"array(days % {radix}, int(days div {radix}))"),
        f"array{_DAY_RADICES}",
        f"date_format(date_add({_FIRST_DAY}, numbers[0] + {radix} * numbers[1]), {date_pattern}) || substr(value, 11)",
    )


def _ssn_format() -> Format:
    """Build the format for US Social Security numbers: area 001 to 899 except 666, with a nonzero group and serial."""
    area, group, serial = (f"int(split(value, '-')[{index}])" for index in range(3))
    return Format(
        r"(?<!\d-)[0-8]\d\d-\d\d-\d{4}(?!-\d)",
        f"{area} NOT IN (0, 666) AND {group} > 0 AND {serial} > 0",
        f"array({area} - IF({area} > 666, 2, 1), {group} - 1, {serial} - 1)",
        "array(898, 99, 9999)",
        "format_string('%03d-%02d-%04d', numbers[0] + IF(numbers[0] >= 665, 2, 1), numbers[1] + 1, numbers[2] + 1)",
    )


def _phone_format() -> Format:
    """Build the format for North American phone numbers, with an area code and exchange between 200 and 999.

    Any ten digits match after ``+1``, since a mistyped number can still identify its owner. An area code or exchange
    below 200 stays below 200.
    """
    digits = _extract_digits("value")
    area, exchange, line = (
        f"int(substr({digits}, {start}, {length}))"
        for start, length in ((-10, 3), (-7, 3), (-4, 4))
    )
    min_area, min_exchange = (f"IF({part} < 200, 0, 200)" for part in (area, exchange))
    parts = f"numbers[0] + {min_area}, numbers[1] + {min_exchange}, numbers[2]"
    return Format(
        r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}|(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}",
        "true",
        f"array({area} - {min_area}, {exchange} - {min_exchange}, {line})",
        f"array(IF({area} < 200, 200, 800), IF({exchange} < 200, 200, 800), 10000)",
        _fill_slots(f"format_string('%03d%03d%04d', {parts})"),
    )


def _international_phone_format() -> Format:
    """Build the format for other phone numbers: a plus sign followed by 8 to 15 digits.

    The first three digits, which contain the country code, are preserved. There is no checksum to show where the number
    ends, so the match stops before anything resembling a date or similar value. A trailing four-digit group is excluded
    if it starts a valid card number.
    """
    read, radices, permuted = _character_codec(f"substr({_extract_digits('value')}, 4)")
    digit_pattern = r"[ ()-]{0,2}\d"
    other_pii_pattern = (
        r"\d{1,4}[./-][\d./-]{5}|\(\d{3}\)|[2-9]\d\d [2-9]\d\d[ .-]\d{4}\b"
    )
    card = _card_format()
    card_suffix = r"(?:(?: \d{4}){3}| \d{6} \d{4,5})"
    pattern = rf"\+[2-9](?:{digit_pattern}){{7}}(?:(?! (?:{other_pii_pattern})){digit_pattern}){{0,7}}(?:(?<= \d{{4}}){card_suffix})?"
    is_card = f"value RLIKE {literal(f'^(?:{card.pattern})$')} AND {card.valid}"
    starts_card = let("value", "substr(value, length(number) - 3)", is_card)
    trimmed_number = f"IF(length({_extract_digits('number')}) - 4 >= 8 AND {starts_card}, left(number, length(number) - 5), number)"
    phone_number = let(
        "number",
        f"regexp_replace(value, {literal(card_suffix + '$')}, '')",
        trimmed_number,
    )
    extracted_value = (
        f"IF(length({_extract_digits('value')}) > 15, {phone_number}, value)"
    )
    return Format(
        pattern, "true", read, radices, _fill_slots(permuted), extracted_value
    )


def _ip_address_format() -> Format:
    """Build the format for IPv4 addresses, preserving the number of digits in each octet."""
    octets = "split(value, '[.]')"
    min_octet = "array(0, 10, 100)[length(part) - 1]"
    return Format(
        r"(?<!\d\.)(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})(?!\.\d)",
        f"forall({octets}, part -> int(part) < 256)",
        f"transform({octets}, part -> int(part) - {min_octet})",
        f"transform({octets}, part -> array(10, 90, 156)[length(part) - 1])",
        f"array_join(transform({octets}, (part, at) -> string(numbers[at] + {min_octet})), '.')",
    )


def _email_format() -> Format:
    """Build the format for email addresses in any script, preserving the domain and letters outside ``ALPHABETS``.

    The local part can have any length. One that starts inside a longer run of valid characters only matters when
    another match has consumed the start of the run, and is limited to the standard's length to keep the search linear.
    """
    local_char = rf"[\w.%+\-{_SPACED}]"
    local_part = rf"(?:(?<!{local_char}){local_char}++|(?<=[.+-]){local_char}{{1,64}}+|(?={_UNSPACED})(?<!{_UNSPACED}){_UNSPACED}++)"
    domain = rf"(?:(?:[\d\-{_SPACED}]++|{_UNSPACED}++)\.){{1,126}}(?:{_SPACED}{{2,}}+|{_UNSPACED}{{2,}})"
    return _labelled_format(
        f"{local_part}@{domain}", "[.%+-]*", "substr(value, instr(value, '@'))"
    )


def _credential_format() -> Format:
    """Build the format for cloud access key ids and secrets assigned to names ending in ``password`` or similar.

    The name is preserved. A secret has at least six characters. It ends at its closing quote, or otherwise at a space,
    a quote or the next assignment, excluding trailing punctuation. An unquoted secret after a colon must contain a
    digit, to avoid matching prose.
    """
    key_suffixes = "password|passwd|passphrase|pwd|secret|token|(?:api|access|secret|private)[_-]?key"
    key_name = rf"""(?=\w++(?:-\w++)?["']? ?[=:])\w*?(?i:{key_suffixes})["']? ?"""
    delimiters = r"""\s"'\x{2000}-\x{10FFFF}"""
    unquoted = rf"[^{delimiters}]{{6,}}?(?=[.,;:)\]}}>]{{0,3}}(?:[{delimiters}]|$)|[&;,]\w++=|\W{key_name}[=:])"
    quoted = rf"""(?:"[^"\n]{{6,}}+"|'[^'\n]{{6,}}+'|["']{unquoted})"""
    assignment = (
        rf"{key_name}(?:[=:] ?{quoted}|(?:= ?|: ?(?=[^{delimiters}:\d]*+\d)){unquoted})"
    )
    closing_quote = """IF(right(value, 1) IN ('"', "'"), right(value, 1), '')"""
    return _labelled_format(
        rf"A[KS]IA[A-Z\d]{{16}}|{assignment}",
        r"""(?:[^=:]*[=:] ?["']?|A[KS]IA)""",
        closing_quote,
    )


# No format starts like an ordinary word, so this cheap prefilter rules out most positions before any pattern is tried.
PROSE_PATTERN = r"[A-Za-z\x{C0}-\x{1FFF}]{0,24}+\.?[\s,](?![=:])"

FORMATS = {
    "email": _email_format(),
    "credential": _credential_format(),
    "iban": _iban_format(),
    "card": _card_format(),
    "date": _date_format(),
    "social_security": _ssn_format(),
    "phone": _phone_format(),
    "international_phone": _international_phone_format(),
    "ip_address": _ip_address_format(),
}
