"""Replace personal data by pseudonyms of the same format.

Card, account, social security and phone numbers, IP addresses, dates, mail
names and credentials are recognised, validated where their format allows it
(check digits, calendar, ranges) and permuted with a keyed Feistel network
within their own format. Equal values get equal pseudonyms in every document,
different values different ones, and only the holder of the key can link them
back. Text that fails validation stays as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
# Characters that a mail name may hold besides signs; each stays within its own row.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœß")


def permute(value: int, size: int, key: str, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``, one for each ``kind``.

    A Feistel network over the smallest grid that holds ``size`` numbers;
    results outside the range are permuted again until they fall inside.
    """
    rows = isqrt(size - 1) + 1
    columns = -(-size // rows)
    while True:
        left, right = divmod(value, columns)
        for k in range(0, ROUNDS, 2):
            left = (left + _round(key, kind, size, k, right)) % rows
            right = (right + _round(key, kind, size, k + 1, left)) % columns
        value = left * columns + right
        if value < size:
            return value


def _round(key: str, kind: str, size: int, k: int, half: int) -> int:
    text = f"{kind}|{size}|{k}|{half}".encode()
    return int.from_bytes(hashlib.blake2b(text, key=hashlib.sha256(key.encode()).digest(), digest_size=24).digest(), "big")


def _fill(form: str, symbols: str, wanted: str) -> str:
    """``form`` with its characters among ``wanted`` replaced by ``symbols`` in turn; case is kept."""
    new = iter(symbols)
    return "".join((c if c.lower() not in wanted else (n.upper() if (n := next(new)) != "ß" and c.isupper() else n))
                   for c in form)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: str) -> str | None:
    digits = _digits(text)
    if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    new = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'card'):0{len(digits) - 1}d}"
    return _fill(text, new + luhn_digit(new), "0123456789")


def _account(text: str, key: str) -> str | None:
    plain = text.replace(" ", "").upper()
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    digits = _digits(plain[4:])
    new = _fill(plain[4:], f"{permute(int(digits), 10 ** len(digits), key, 'account'):0{len(digits)}d}", "0123456789")
    check = 98 - number(new + plain[:2] + "00") % 97
    return _fill(text, f"{check:02d}{_digits(new)}", "0123456789")


def _social(text: str, key: str) -> str | None:
    area, group, serial = int(text[:3]), int(text[4:6]), int(text[7:])
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(value, len(areas) * 99 * 9999, key, "social"), 9999)
    area, group = divmod(rest, 99)
    return f"{areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}"


def _phone(text: str, key: str) -> str | None:
    digits = _digits(text)
    if not 10 <= len(digits) <= 15:
        return None
    country = re.match(r"\+\d+", text)
    keep = min(len(country.group()) - 1, 3) if country else 0
    own = digits[keep:]
    return _fill(text, digits[:keep] + f"{permute(int(own), 10 ** len(own), key, 'phone'):0{len(own)}d}", "0123456789")


def _address(text: str, key: str) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "address").to_bytes(4, "big"))


def _date(text: str, key: str) -> str | None:
    for form in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
        try:
            day = dt.datetime.strptime(text, form).date().toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        return dt.date.fromordinal(FIRST_DAY + new).strftime(form)
    return None


def _mail(text: str, key: str) -> str | None:
    name, _, host = text.partition("@")
    rows = [next((a for a in ALPHABETS if c in a), c) for c in name.lower()]
    value, size = 0, 1
    for c, row in zip(name.lower(), rows):
        value, size = value * len(row) + row.index(c), size * len(row)
    if size == 1:
        return None
    value = permute(value, size, key, "mail")
    new = []
    for row in reversed(rows):
        value, at = divmod(value, len(row))
        new += [row[at]] if len(row) > 1 else []
    return _fill(name, "".join(reversed(new)), "".join(ALPHABETS)) + "@" + host


def _credential(text: str, key: str) -> str | None:
    new = permute(int(text, 16), 16 ** len(text), key, "credential")
    return _fill(text, f"{new:0{len(text)}x}", "0123456789abcdef")


# The kinds in order of precedence: pattern and pseudonym, None for text that is no such value.
KINDS: dict[str, tuple[str, Callable[[str, str], str | None]]] = {
    "mail": (r"[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "credential": (r"(?i:(?<=token = \")|(?<=secret = \")|(?<=api_key = \")|(?<=password = \"))[0-9A-Fa-f]{16,128}(?=\")", _credential),
    "account": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "date": (r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![/-]?\d)", _date),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    "card": (r"(?<!\d)(?<!\d[ -])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![ -]?\d)", _card),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
              r"|(?<![\d-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])", _phone),
}
NUMBERS = re.compile("|".join(f"(?P<{k}>{p})" for k, (p, _) in KINDS.items() if k != "mail"))
MAILS = re.compile(f"(?P<mail>{KINDS['mail'][0]})")
DIGIT = re.compile(r"\d")


def pseudonymise(df: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``df`` with the personal data in ``text`` replaced; ``count`` names an
    optional column for the number of values replaced in each row.

    Lengths of texts only change by the digits of IP addresses. Null and empty
    texts stay as they are. A column of the name ``count`` is replaced.
    """
    def replace(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        @lru_cache(100_000)
        def new(kind: str, value: str) -> str | None:
            return KINDS[kind][1](value, key)

        for series in texts:
            out, counts = [], []
            for value in series:
                n = 0

                def put(match: re.Match) -> str:
                    nonlocal n
                    found = new(match.lastgroup, match.group())
                    n += found is not None
                    return match.group() if found is None else found

                if isinstance(value, str) and DIGIT.search(value):
                    value = NUMBERS.sub(put, value)
                if isinstance(value, str) and "@" in value:
                    value = MAILS.sub(put, value)
                out.append(value)
                counts.append(n)
            yield pd.DataFrame({"text": out, "n": counts})

    changed = df.withColumn("_changed", F.pandas_udf(replace, "text string, n int")(F.col(text)))
    columns = [F.col("_changed.text").alias(c) if c == text else df[c] for c in df.columns if c != count]
    return changed.select(*columns, *([F.col("_changed.n").alias(count)] if count else []))
