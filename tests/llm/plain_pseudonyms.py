"""Pure-Python reference implementation of pseudonymization: a brute-force span scanner and a Feistel network.

Each PII kind has a handler that returns the value's pseudonym, or ``None`` if the value is not valid for that kind.
"""

import hashlib
import re
import string
from datetime import date, datetime, timedelta
from functools import cache, partial

from xxhash import xxh64_intdigest

CYRILLIC = "".join(map(chr, range(ord("а"), ord("я") + 1)))
SECRET_NAMES = ("password", "secret", "token", "api_key", "access_key")


def feistel(secret, kind, numbers, radices):
    key = hashlib.sha256(secret.encode()).hexdigest()
    state = list(numbers)
    for round_num in range(1, 11):
        digest = hashlib.sha256(
            f"{key}|{kind}|{round_num}|{radices}|{state[1 - round_num % 2 :: 2]}".encode()
        ).hexdigest()
        for i in range(round_num % 2, len(state), 2):
            shift = xxh64_intdigest(
                i.to_bytes(4, "little"), xxh64_intdigest(digest.encode(), 42)
            )
            state[i] = (state[i] + shift - (shift >> 63 << 64)) % radices[i]
    return state


def permute_characters(permute, text):
    known_alphabets = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        CYRILLIC,
    )
    alphabets = [
        next((alphabet for alphabet in known_alphabets if char in alphabet), char)
        for char in text
    ]
    indices = permute(list(map(str.index, alphabets, text)), list(map(len, alphabets)))
    return "".join(alphabet[index] for alphabet, index in zip(alphabets, indices))


def restore_format(value, replacements):
    replacements = iter(replacements)
    return "".join(next(replacements) if char.isalnum() else char for char in value)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def card(permute, value, before, after):
    digits = re.sub(r"\D", "", value)
    layouts = [
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999-999999-99999",
        "9999 999999 99999",
    ]
    layouts += ["9" * length for length in range(13, 20)]
    is_candidate = (
        re.sub(r"\d", "9", value) in layouts
        and value[0] in "23456"
        and not re.match(r"20\d\d\D", value)
    )
    if is_candidate and passes_luhn(digits) and not re.search(r"\d[.,]$", before):
        payload = digits[:2] + permute_characters(permute, digits[2:-1])
        return restore_format(
            value,
            next(
                filter(
                    passes_luhn,
                    (payload + check_digit for check_digit in string.digits),
                )
            ),
        )


def iban(permute, value, before, after):
    def compute_check_digits(account):
        return f"{98 - int(''.join(str(int(char, 36)) for char in account + value[:2]) + '00') % 97:02d}"

    compact = value.replace(" ", "")
    if (
        re.fullmatch(r"[A-Z]{2}\d\d[A-Z\d]{11,30}", compact)
        and compute_check_digits(compact[4:]) == compact[2:4]
    ):
        if value in (compact, " ".join(re.findall(".{1,4}", compact))):
            account = permute_characters(permute, compact[4:])
            return restore_format(
                value, value[:2] + compute_check_digits(account) + account
            )


def day(permute, value, before, after):
    date_format = {
        "9999-99-99": "%Y-%m-%d",
        "99.99.9999": "%d.%m.%Y",
        "99/99/9999": "%m/%d/%Y",
    }
    try:
        date_format = date_format[re.sub(r"\d", "9", value)]
        days = (datetime.strptime(value, date_format).date() - date(1900, 1, 1)).days
    except (KeyError, ValueError):
        return None
    low, high = permute([days % 17, days // 17], [17, 4297])
    return (date(1900, 1, 1) + timedelta(low + 17 * high)).strftime(date_format)


def permute_parts(permute, parts, domains):
    """Permute each part within its domain, or return ``None`` if any part is outside its domain."""
    if all(part in domain for part, domain in zip(parts, domains)):
        indices = permute(
            [domain.index(part) for part, domain in zip(parts, domains)],
            list(map(len, domains)),
        )
        return [domain[index] for index, domain in zip(indices, domains)]


def social_security(permute, value, before, after):
    if re.fullmatch(r"\d{3}-\d\d-\d{4}", value):
        domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
        parts = permute_parts(permute, list(map(int, value.split("-"))), domains)
        return parts and "{:03d}-{:02d}-{:04d}".format(*parts)


def ip_address(permute, value, before, after):
    if (
        re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", value)
        and not before.endswith(".")
        and not after.startswith(".")
    ):
        domains = [
            (range(10), range(10, 100), range(100, 256))[len(octet) - 1]
            for octet in value.split(".")
        ]
        octets = permute_parts(permute, list(map(int, value.split("."))), domains)
        return octets and ".".join(map(str, octets))


@cache
def phone_layouts(prefixed):
    separators = ["", " ", ".", "-"] if prefixed else " .-"
    area_codes = ["(999)", "(999) ", *(f"999{sep}" for sep in separators)]
    prefixes = [f"+9{sep}" for sep in separators] if prefixed else [""]
    return {
        f"{prefix}{area_code}999{sep}9999"
        for prefix in prefixes
        for area_code in area_codes
        for sep in separators
    }


def phone(permute, value, before, after):
    prefixed = value.startswith("+1")
    digits = re.sub(r"\D", "", value)
    if re.sub(r"\d", "9", value) in phone_layouts(prefixed):
        parts = [int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])]
        domains = [
            range(200) if prefixed and part < 200 else range(200, 1000)
            for part in parts[:2]
        ]
        parts = permute_parts(permute, parts, [*domains, range(10_000)])
        return parts and restore_format(
            value, digits[:-10] + "{:03d}{:03d}{:04d}".format(*parts)
        )


def international_phone(permute, value, before, after):
    def starts_another_value(words):
        lookahead = " ".join(words[:4])
        prefixes = [
            lookahead[: match.end()] for match in re.finditer(r"\d\b", lookahead)
        ]
        is_card_or_phone = any(
            handler(permute, prefix, "", "")
            for handler in (card, phone)
            for prefix in prefixes
        )
        return is_card_or_phone or re.match(
            r"9{1,4}[./-][9./-]{5}|\(999\)", re.sub(r"\d", "9", lookahead)
        )

    digits = re.sub(r"\D", "", value)
    if re.fullmatch(r"\+[2-9]([ ()-]{0,2}\d)+", value) and 8 <= len(digits) <= 15:
        words = (value + after).split(" ")
        optional_indices = (
            i
            for i in range(value.count(" ") + 1)
            if sum(map(str.isdigit, "".join(words[:i]))) >= 8
        )
        if not any(starts_another_value(words[i:]) for i in optional_indices):
            return restore_format(
                value, digits[:3] + permute_characters(permute, digits[3:])
            )


def credential(permute, value, before, after):
    if re.fullmatch(r"A[KS]IA[A-Z\d]{16}", value):
        return value[:4] + permute_characters(permute, value[4:])
    if assignment := re.fullmatch(r"""(\w+)["']? ?([=:]) ?(["']?)(.*)""", value):
        name, separator, quote, rest = assignment.groups()
        secret = (
            (rest + after).split(quote)[0]
            if quote
            else (rest + after).split(" ")[0].rstrip(".,;:)")
        )
        looks_like_secret = quote or separator == "=" or any(map(str.isdigit, secret))
        if (
            name.lower().endswith(SECRET_NAMES)
            and rest == secret + quote
            and len(secret) >= 6
            and looks_like_secret
        ):
            return (
                value[: assignment.start(4)]
                + permute_characters(permute, secret)
                + quote
            )


def email(permute, value, before, after):
    if address := re.fullmatch(r"([\w.+]+)(@(\w+\.)+[a-z]{2,})", value):
        return permute_characters(permute, address[1]) + address[2]


READERS = {
    "card": card,
    "iban": iban,
    "date": day,
    "social_security": social_security,
    "ip_address": ip_address,
    "email": email,
    "phone": phone,
    "international_phone": international_phone,
    "credential": credential,
}


def reference_pseudonymize(text, secret, kinds=tuple(READERS)):
    """Replace the leftmost-longest valid matches and return the pseudonymized text and the matched spans."""
    boundary_patterns = r"(?<!\w)[\w+(]", r"(?<=\S)(?!\w)"
    starts, stops = (
        [match.start() for match in re.finditer(pattern, text)]
        for pattern in boundary_patterns
    )
    result, spans = "", []
    for start, stop in (
        (start, stop) for start in starts for stop in reversed(stops) if stop > start
    ):
        for kind in kinds:
            handler = READERS[kind]
            permute = partial(feistel, secret, kind)
            if len(result) <= start and (
                pseudonym := handler(
                    permute, text[start:stop], text[:start], text[stop:]
                )
            ):
                result += text[len(result) : start] + pseudonym
                spans.append((kind, start, stop - start))
    return result + text[len(result) :], spans
