"""Format-preserving pseudonyms for personal data in texts.

Card, account, social security and phone numbers, network addresses, dates, e-mail addresses and
access tokens are found by pattern and, where the format allows it, validated: the check digits of
a card or account number, the range of an address' parts, the calendar for a date.  What varies in a value is then
permuted by a keyed Feistel network within its own format: a card number becomes another one
with a right check digit, a date another date.  Equal values get equal pseudonyms in every
document, different values different ones, and only the holder of the key can undo it.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, datetime
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

EMAIL = r"(?<![\w.+\u0080-\U0010FFFF-])[A-Za-z0-9\u0080-\U0010FFFF][\w.+\u0080-\U0010FFFF-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
TOKEN = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])(?:\d{4}-\d\d-\d\d|\d\d(?:\.\d\d\.|/\d\d/|-\d\d-)\d{4})(?![\d-])"
PHONE = r"(?<![\d+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\.?\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])|(?<![\d+])(?<!\d[ -])(?:0\d{1,4} \d{3,4} \d{3,4}|\d{3} \d{3} \d{4})(?![ -]?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
LONG_ADDRESS = r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
FOUND = "|".join(f"(?P<{name}>{p})" for name, p in [
    ("email", EMAIL), ("token", TOKEN), ("account", ACCOUNT), ("long_address", LONG_ADDRESS), ("address", ADDRESS),
    ("date", DATE), ("social", SOCIAL), ("phone", PHONE), ("card", CARD)
])

#: How cards show their numbers: in one piece or in an issuer's groups.
PRINTED = re.compile(
    r"(?=[3-6]|2[2-7])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}|6\d{3}([ -])(?:\d{4}\3){3}\d{3})",
    re.ASCII,
)
#: Groups that may be a card's when other numbers stand beside them.
LIKELY = re.compile(r"\d{3,}(?:[ -]\d{3,})*", re.ASCII)
GROUP, BESIDE = re.compile(r"[ -]?\d{1,20}", re.ASCII), re.compile(r"(?<=\d[ -])\d", re.ASCII)

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def permute(number: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0..size-1 (a Feistel network; cycles are walked until the result
    lies inside)."""
    width = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(number, width)
        for k in range(ROUNDS):
            said = hashlib.blake2b(f"{tweak}|{size}|{k}|{right}".encode(), key=key, digest_size=32).digest()
            left, right = right, (left + int.from_bytes(said, "big")) % width
        number = left * width + right
        if number < size:
            return number


def spelled(value: str, key: bytes, kind: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
    """Permute a value among all with the same characters' classes in the same places."""
    classes = [next((a for a in alphabets if c in a), c) for c in value]
    size, number = 1, 0
    for c, alphabet in zip(value, classes):
        size, number = size * len(alphabet), number * len(alphabet) + alphabet.index(c)
    if size == 1:
        return value
    number = permute(number, size, key, f"{kind}|{''.join(a[0] if len(a) > 1 else a for a in classes)}")
    out = []
    for alphabet in reversed(classes):
        number, at = divmod(number, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The last digit that completes a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def account_check(country: str, rest: str) -> str:
    """The two check digits of an international account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{rest}{country}00')) % 97:02d}"


def refill(layout: str, digits: str) -> str:
    """The layout with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in layout)


def pseudonym(kind: str, value: str, key: bytes) -> str:
    """The pseudonym of a value of the given kind, or the value itself if it is not valid."""
    if kind == "email":
        name, _, host = value.partition("@")
        # Names of any length are spelled anew; the domain says nothing about the person.
        return f"{spelled(name, key, kind)}@{host}"
    if kind == "token":
        return spelled(value, key, kind, (DIGITS + "abcdef",) if value == value.lower() else (DIGITS + "ABCDEF",))
    if kind == "account":
        # A word in capitals may follow the number.
        for end in [len(value), *(m.start() for m in reversed(list(re.finditer(" ", value))))]:
            plain = value[:end].replace(" ", "")
            if len(plain) >= 15 and account_check(plain[:2], plain[4:]) == plain[2:4]:
                rest = spelled(plain[4:], key, f"{kind}|{plain[:2]}")
                new = iter(plain[:2] + account_check(plain[:2], rest) + rest)
                return "".join(c if c == " " else next(new) for c in value[:end]) + value[end:]
        return value
    if kind == "long_address":
        try:
            number = int(IPv6Address(value))
        except ValueError:
            return value
        return str(IPv6Address(permute(number, 1 << 128, key, kind)))
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return value
        number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        digits = re.sub(r"\D", "", value)
        # A date whose second number can't be a month has the month first.
        layout = "%Y%m%d" if value[4] == "-" else "%m%d%Y" if digits[2:4] > "12" else "%d%m%Y"
        try:
            day = datetime.strptime(digits, layout).toordinal()
        except ValueError:
            return value
        if not FIRST_DAY <= day <= LAST_DAY:
            return value
        while True:
            day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind)
            new = date.fromordinal(day)
            if layout != "%m%d%Y" or new.day > 12:
                return refill(value, new.strftime(layout))
    digits = re.sub(r"\D", "", value)
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1]:
            return value
        body = spelled(digits[:-1], key, kind)
        return refill(value, body + check_digit(body))
    # The country code stays.
    code = re.match(r"\+\d{1,3}(?=\D)", value)
    start = code.end() if code else 0
    return value[:start] + refill(value[start:], spelled(re.sub(r"\D", "", value[start:]), key, kind))


def card_from(text: str, start: int) -> tuple[int, int]:
    """How surely a valid card number begins at a group of digits, from 0 (none does) to 3, and
    where it ends.  It ends with a group, so a date or security code after it stays apart."""
    best, end, size, first = (0, start), start, 0, not BESIDE.match(text, start)
    while group := GROUP.match(text, end):
        end, digits = group.end(), len(group[0].lstrip(" -"))
        size += digits
        if size > 19 or digits < 3 and not first:
            break
        if size >= 13:
            run = text[start:end]
            sure = 3 if PRINTED.fullmatch(run) else 2 if LIKELY.fullmatch(run) else int(first and not GROUP.match(text, end))
            if sure and check_digit((plain := re.sub(r"\D", "", run))[:-1]) == plain[-1]:
                best = max(best, (sure, end))
    return best


def personal_data(text: str, personal: re.Pattern) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of all that looks like personal data, in order."""
    at = 0
    while match := personal.search(text, at):
        kind, (start, at) = match.lastgroup, match.span()
        if kind == "phone":
            # A card number after a phone number is not a part of it.
            cards = (g.start() for g in BESIDE.finditer(text, start, at))
            card = next((g for g in cards if (found := card_from(text, g))[0] == 3 and found[1] > at), None)
            if card and (match := personal.match(text, start, card - 1)):
                kind, at = match.lastgroup, match.end()
        if kind == "card":
            sure, at = card_from(text, start)
            if not sure or any(card_from(text, g.start())[0] > sure for g in BESIDE.finditer(text, start + 1, at)):
                # What follows the first group may be a card number, a date or an address.
                at = GROUP.match(text, start).end()
                continue
        yield kind, start, at


def replacer(key: str | None = None) -> Callable[[Column], Column]:
    """A column function: text to a struct of the text with pseudonyms and their number.

    Without a key, a new random one is made and thrown away, so nobody can undo the pseudonyms,
    and another call gives others."""
    secret = hashlib.blake2b((key or secrets.token_hex()).encode()).digest()

    @F.pandas_udf("text string, n_replaced int")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        personal, telling = re.compile(FOUND, re.ASCII), re.compile(r"[0-9@]").search
        for texts in batches:
            out, counts = [], []
            for text in texts:
                n, done, parts = 0, 0, []
                if text and telling(text):
                    for kind, start, end in personal_data(text, personal):
                        changed = pseudonym(kind, text[start:end], secret)
                        n += changed != text[start:end]
                        parts += text[done:start], changed
                        done = end
                out.append("".join([*parts, text[done:]]) if parts else text)
                counts.append(n)
            yield pd.DataFrame({"text": pd.Series(out, dtype=object), "n_replaced": counts})

    return replaced


def pseudonymize(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The documents with personal data in their texts replaced by pseudonyms.

    All rows and columns stay; only text changes.  A NULL or empty text stays as it is, and
    invalid values (a card number with a wrong check digit) are left alone.  Pass a secret key to get equal
    pseudonyms in several runs."""
    return docs.withColumn("text", replacer(key)(F.col("text"))["text"])


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """doc_id, text with pseudonyms and their number, for every document."""
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", replacer(key)(F.col("text")).alias("found"))
        .select("doc_id", "found.text", "found.n_replaced")
    )
