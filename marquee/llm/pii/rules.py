"""Regex patterns and validators for email addresses, IPv4 addresses, payment cards and international phone numbers.

Each pattern yields its leftmost non-overlapping matches. A match that fails validation is dropped, not retried.
"""

import re
from collections.abc import Callable, Iterator

# Digit sum of 2 * d for each digit d.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn_checksum(digits: bytes) -> int:
    """Return the Luhn checksum of ASCII digits, which is 0 for a valid card number."""
    values = [digit - ord("0") for digit in reversed(digits)]
    return (sum(values[0::2]) + sum(LUHN_DOUBLES[value] for value in values[1::2])) % 10


def _extract_digits(match: re.Match[bytes]) -> bytes:
    return match[0].translate(None, b" ().+-")


def _is_ip_address(match: re.Match[bytes]) -> bool:
    octets = [octet.lstrip(b"0").zfill(3) for octet in match[0].split(b".")]
    return all(len(octet) == 3 and octet <= b"255" for octet in octets)


# A naive pattern would rescan a long run of letters or digits from every byte. To avoid this, the email pattern
# consumes the run even when no domain follows, and the IP pattern matches only at the start of a run.
RULES: dict[str, tuple[re.Pattern[bytes], Callable[[re.Match[bytes]], bool]]] = {
    "email": (
        re.compile(rb"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: match[1] is not None,
    ),
    "ip": (re.compile(rb"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip_address),
    "card": (
        re.compile(rb"[0-9](?:[ -]?[0-9])++"),
        lambda match: 12 <= len(digits := _extract_digits(match)) <= 19
        and luhn_checksum(digits) == 0,
    ),
    "phone": (
        re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_rule_matches(text: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for every valid match. Matches of different kinds may overlap."""
    for kind, (pattern, is_valid) in RULES.items():
        yield from (
            (*match.span(), kind) for match in pattern.finditer(text) if is_valid(match)
        )
