"""Supported PII types, each with a regex pattern, validation rules and a format-preserving permutation."""

import re
import string
import unicodedata
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from questframe.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# English month names.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_NAME = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)
# Maps each date pattern to its year/month/day field order. None means ambiguous: either day-first or month-first.
_DATE_LAYOUTS = {
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}": "ymd",
    r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}": "dmy",
    r"(?:1[3-9]|2[0-9]|3[01])(?:/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}": "dmy",
    r"[0-9]{1,2}(?:/(?:1[3-9]|2[0-9]|3[01])/|-(?:1[3-9]|2[0-9]|3[01])-)[0-9]{4}": "mdy",
    r"[0-9]{1,2}(?:/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}": None,
    rf"[0-9]{{1,2}} (?:{_MONTH_NAME}) [0-9]{{4}}": "dmy",
    rf"(?:{_MONTH_NAME}) [0-9]{{1,2}}, [0-9]{{4}}": "mdy",
}
_DATE_FIELD = re.compile(r"\w+")
_OCTETS = {
    width: [str(octet) for octet in range(256) if len(str(octet)) == width]
    for width in (1, 2, 3)
}
_is_valid_ssn = re.compile(r"(?!000|666|9)...(?!00)..(?!0000)....").fullmatch
_is_north_american_number = re.compile(r"[2-9]..[2-9]......").fullmatch


class PiiType(NamedTuple):
    """A regex valid in both Java and Python, and a function that returns a match's pseudonym, or None if invalid."""

    pattern: str
    pseudonym: Callable[[str, FeistelCipher], str | None]


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to ``digits``."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Return the two check digits that follow the country code in an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02d}"


def _pseudonymise_card(match: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving its leading network digit and Luhn validity.

    If the first four groups are valid on their own, they are treated as a card followed by an unrelated number. The
    pseudonym of a longer card therefore also preserves whether its first sixteen digits pass the Luhn check.
    """
    digits = _extract_digits(match)
    network, account = digits[0], digits[1:-1]

    def has_valid_prefix(candidate: str) -> bool:
        return (
            len(candidate) > 14
            and luhn_check_digit(network + candidate[:14]) == candidate[14]
        )

    if (
        network not in "23456"
        or luhn_check_digit(digits[:-1]) != digits[-1]
        or (match != digits and has_valid_prefix(account))
    ):
        return None
    prefix_is_valid = has_valid_prefix(account)
    payload = network + _permute_digits(
        account,
        cipher,
        f"card {network}",
        lambda candidate: has_valid_prefix(candidate) == prefix_is_valid,
    )
    return _replace_digits(match, payload + luhn_check_digit(payload))


def _pseudonymise_iban(match: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and any letters and recomputing the check digits."""
    compact = match.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if check_digits != iban_check_digits(country, account):
        return None
    digits = _permute_digits(_extract_digits(account), cipher, f"iban {country}")
    return _replace_digits(
        match, iban_check_digits(country, _replace_digits(account, digits)) + digits
    )


def _pseudonymise_ssn(match: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(match)
    return (
        _replace_digits(match, _permute_digits(digits, cipher, "ssn", _is_valid_ssn))
        if _is_valid_ssn(digits)
        else None
    )


def _pseudonymise_phone(match: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number, preserving country code 1, or the first two digits for other countries.

    A number without a country code must be a valid North American number.
    """
    digits = _extract_digits(match)
    if not match.startswith("+") and not _is_north_american_number(digits):
        return None
    if match.startswith("+") and digits[0] != "1":
        return _replace_digits(
            match,
            digits[:2] + _permute_digits(digits[2:], cipher, f"phone {digits[:2]}"),
        )
    return _replace_digits(
        match,
        digits[:-10]
        + _permute_digits(digits[-10:], cipher, "phone 1", _is_north_american_number),
    )


def _pseudonymise_ip_address(match: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = match.split(".")
    if any(octet not in _OCTETS[len(octet)] for octet in octets):
        return None
    tweak = f"ip {[len(octet) for octet in octets]}"
    return ".".join(
        cipher.permute_symbols(octets, [_OCTETS[len(octet)] for octet in octets], tweak)
    )


def _pseudonymise_date(
    match: str, cipher: FeistelCipher, open_order: str = "mdy"
) -> str | None:
    """Pseudonymise a date, mapping it to the same replacement date in every format.

    With slashes or hyphens, the field order is only unambiguous when the day is above 12. Such dates are permuted
    among themselves, so a pseudonym is always parsed in the same field order as its original.
    """
    field_order = (
        next(
            order
            for pattern, order in _DATE_LAYOUTS.items()
            if re.fullmatch(pattern, match)
        )
        or open_order
    )
    raw_fields = dict(zip(field_order, _DATE_FIELD.findall(match), strict=True))
    month_names = next(
        (names for names in (_MONTHS, _SHORT_MONTHS) if raw_fields["m"] in names), None
    )
    month_number = (
        month_names.index(raw_fields["m"]) + 1 if month_names else int(raw_fields["m"])
    )
    try:
        date_value = date(int(raw_fields["y"]), month_number, int(raw_fields["d"]))
    except ValueError:
        return None
    if not FIRST_DAY <= date_value.toordinal() <= LAST_DAY:
        return None

    is_unambiguous = date_value.day > 12
    while True:
        day_offset = cipher.permute(
            date_value.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"
        )
        date_value = date.fromordinal(FIRST_DAY + day_offset)
        if (date_value.day > 12) == is_unambiguous:
            break
    month = (
        month_names[date_value.month - 1]
        if month_names
        else str(date_value.month).zfill(len(raw_fields["m"]))
    )
    new_fields = map(
        {
            "y": str(date_value.year),
            "m": month,
            "d": str(date_value.day).zfill(len(raw_fields["d"])),
        }.get,
        field_order,
    )
    return _DATE_FIELD.sub(lambda _: next(new_fields), match)


def _pseudonymise_email(match: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address, preserving its domain, punctuation and each character's category and script."""
    local_part, domain = match.split("@")
    alphabets = [
        _get_same_category_chars(char) if char.isalnum() else char
        for char in local_part
    ]
    return (
        "".join(
            cipher.permute_symbols(local_part, alphabets, f"email {domain.lower()}")
        )
        + f"@{domain}"
    )


def _get_same_category_chars(char: str) -> list[str]:
    """Return the characters in the same aligned block of 128 code points and Unicode category as ``char``."""
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return [
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(char)
    ]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, digits: str) -> str:
    remaining = iter(digits)
    return re.sub("[0-9]", lambda _: next(remaining), text)


def _permute_digits(
    digits: str,
    cipher: FeistelCipher,
    tweak: str,
    is_valid: Callable[[str], object] = bool,
) -> str:
    return "".join(
        cipher.permute_symbols(digits, [string.digits] * len(digits), tweak, is_valid)
    )


# Order matters: if several patterns match at the same position, the first takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}",
        _pseudonymise_email,
    ),
    "iban": PiiType(
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": PiiType(
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymise_card,
    ),
    "ssn": PiiType(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    "phone": PiiType(
        r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        r"|\+[2-9](?:\)?[ .-]?\(?[0-9]){7,14}"
        r"|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        _pseudonymise_phone,
    ),
    "ip_address": PiiType(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}", _pseudonymise_ip_address),
    "date": PiiType("|".join(_DATE_LAYOUTS), _pseudonymise_date),
}
DAY_FIRST_PII_TYPES = PII_TYPES | {
    "date": PII_TYPES["date"]._replace(
        pseudonym=partial(_pseudonymise_date, open_order="dmy")
    )
}
