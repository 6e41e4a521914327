"""Extract identifier mentions from text: rule-based seeds, candidates and their context patterns.

Every regex here runs in linear time in the length of the text, even on long runs of digits or
letters.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")
# Any text that contains a seed or a candidate matches this pattern.
PREFILTER_PATTERN = r"[0123456789@]|[(\[]at[)\]]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CONNECTOR_PATTERN = (
    r"[.@/+-]{1,2}| ?[(\[](?:at|dot)[)\]] ?|(?<=[0-9])[ ():-]{1,2}(?=[0-9])"
)
_COMPOUND_TOKEN = re.compile(
    rf"(?:[@+]|\((?=[0-9]+\)))?\w+(?:(?:{_CONNECTOR_PATTERN})\w+)*"
)
_AT_SIGN = re.compile(r"@|[(\[]at[)\]]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"\w+|\S")
_CONTEXT_CHARACTERS = 64


class Mention(NamedTuple):
    """A span `[start, end)` in code points. `kind` is None for a candidate that matches no rule."""

    start: int
    end: int
    kind: str | None


def find_seeds(text: str) -> Iterator[Mention]:
    """Yield the leftmost, non-overlapping matches of each kind that pass validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, lambda number: 9 <= len(_DIGIT.findall(number)) <= 15),
    ):
        matches = pattern.finditer(text)
        yield from (
            Mention(*match.span(), kind) for match in matches if is_valid(match[0])
        )


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield the seeds, then any address- or serial-number-like tokens that do not overlap them."""
    seed_mask = bytearray(len(text))
    for seed in find_seeds(text):
        seed_mask[seed.start : seed.end] = b"\1" * (seed.end - seed.start)
        yield seed
    for match in _COMPOUND_TOKEN.finditer(text):
        token = match[0]
        if len(token) < 6 or token.isalpha() or seed_mask.find(1, *match.span()) >= 0:
            continue
        if _AT_SIGN.search(token) or len(_DIGIT.findall(token)) >= 4:
            yield Mention(*match.span(), None)


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return patterns of up to two tokens from the mention's line, e.g. `call _` and `me at _`."""
    before = text[
        max(mention.start - _CONTEXT_CHARACTERS, 0) : mention.start
    ].rpartition("\n")[2]
    after = text[mention.end : mention.end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left, right = (
        _TOKEN.findall(_DIGIT.sub("0", side.lower())) for side in (before, after)
    )
    contexts = (
        (left[-1:], []),
        (left[-2:], []),
        (left[-1:], right[:1]),
        ([], right[:2]),
    )
    patterns = {" ".join([*prefix, "_", *suffix]) for prefix, suffix in contexts}
    return sorted(pattern for pattern in patterns if any(map(str.isalpha, pattern)))


def _find_emails(text: str) -> Iterator[Mention]:
    # Scan backwards from the @ sign to avoid attempting a match at every letter of the text.
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Mention(start, domain.end(), "email")
            min_start = domain.end()


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(number: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
