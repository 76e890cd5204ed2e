"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass their own validity rule (payment cards, bank accounts, social security
numbers, phone numbers, IP addresses), calendar dates, e-mail names and long hexadecimal
tokens are replaced by another valid value of the same format. The replacement is a keyed
permutation (a Feistel network) of all values of that format, so equal values get equal
pseudonyms in every document, different values stay different, and the holder of the key
can undo it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import text as tx

KEY_SETTING = "spark.airstrata.pseudonymKey"
ROUNDS = 8

_NUMBER = re.compile(
    r"""(?:(?<![\w.+-])|(?=\())(?:
      (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
    | (?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5})
    | (?P<date>(?:19|20)\d\d-\d\d-\d\d | \d\d[./]\d\d[./](?:19|20)\d\d)
    | (?P<ssn>\d{3}-\d\d-\d{4})
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<national>(?:1[ .-])?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4})
    | (?P<card>\d(?:[ -]?\d){12,18})
    | (?P<trunk>(?:\(0\d{1,4}\)[ ]?|0\d{1,4}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3})
    )(?![\w-]|\.\d)""",
    re.X,
)
_TOKEN = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])")
_EMAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]{1,64})(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")
_DIGIT = re.compile(r"\d")

#: Area and exchange codes of North American numbers: no 0 or 1 in front, no service codes such as 911.
EXCHANGES = [n for n in range(200, 1000) if n % 100 != 11]
AREAS = [n for n in EXCHANGES if n // 10 % 10 != 9]

FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal() - dt.date(1900, 1, 1).toordinal()


#: Days after a month's 12th, which 12/25/1980 can only mean as month-day-year, and the others. Each kind is permuted
#: for itself, whatever the format, so a pseudonym is read the way it was written.
LATE_DAYS = [day for day in range(DAYS) if dt.date.fromordinal(FIRST_DAY + day).day > 12]
EARLY_DAYS = [day for day in range(DAYS) if dt.date.fromordinal(FIRST_DAY + day).day <= 12]


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of range(size); `kind` separates formats of equal size.

    The network works on pairs (left, right) of about the root of `size`; results outside
    the range are permuted again until one falls inside.
    """
    a = isqrt(size - 1) + 1 if size > 1 else 1
    b = -(-size // a)

    def f(turn: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{kind}|{size}|{turn}|{half}".encode(), key=key, digest_size=48).digest())

    while True:
        left, right = divmod(value, b)
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            sign = -1 if undo else 1
            if turn % 2:
                right = (right + sign * f(turn, left)) % b
            else:
                left = (left + sign * f(turn, right)) % a
        value = left * b + right
        if value < size:
            return value


def luhn(digits: str) -> int:
    """The check digit that belongs behind `digits`."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _refill(shape: str, digits: str) -> str:
    """`shape` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _card(value: str, swap: Callable[[int, int], int]) -> str:
    digits = re.sub(r"\D", "", value)
    if luhn(digits[:-1]) != int(digits[-1]):
        return value
    body = str(swap(int(digits[:-1]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1)
    return _refill(value, body + str(luhn(body)))


def _iban(value: str, swap: Callable[[int, int], int]) -> str:
    plain = value.replace(" ", "")

    def left_over(text: str) -> int:
        return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97

    digits = re.sub(r"\D", "", plain[4:])
    if left_over(plain) != 1 or not digits:
        return value
    body = _refill(plain[4:], str(swap(int(digits), 10 ** len(digits))).zfill(len(digits)))
    check = str(98 - left_over(plain[:2] + "00" + body)).zfill(2)
    return _refill(value, re.sub(r"\D", "", check + body))


def _phone(value: str, swap: Callable[[int, int], int]) -> str:
    country = re.match(r"\+\d{1,3}", value)[0] if re.match(r"\+\d{1,3}\D", value) else value[:2]
    rest = re.sub(r"\D", "", value[len(country) :])
    if not 7 <= len(rest) <= 14:
        return value
    if _north_american(country, rest):
        return country + _national(value[len(country) :], lambda n, size: swap(n, size, "national"))
    while True:  # other numbers stay other numbers
        rest = str(swap(int(rest), 10 ** len(rest))).zfill(len(rest))
        if not _north_american(country, rest):
            return country + _refill(value[len(country) :], rest)


def _north_american(country: str, rest: str) -> bool:
    """Whether a number with its country's code is one that also occurs without +1."""
    return country == "+1" and len(rest) == 10 and int(rest[:3]) in AREAS and int(rest[3:6]) in EXCHANGES


def _national(value: str, swap: Callable[[int, int], int]) -> str:
    """A North American number without its country's +1."""
    digits = re.sub(r"\D", "", value)
    area, exchange, line = int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
    if area not in AREAS or exchange not in EXCHANGES:
        return value
    place = (AREAS.index(area) * len(EXCHANGES) + EXCHANGES.index(exchange)) * 10**4 + line
    place, line = divmod(swap(place, len(AREAS) * len(EXCHANGES) * 10**4), 10**4)
    area, exchange = divmod(place, len(EXCHANGES))
    return _refill(value, f"{digits[:-10]}{AREAS[area]}{EXCHANGES[exchange]}{line:04}")


def _trunk(value: str, swap: Callable[[int, int], int]) -> str:
    """A number with the trunk prefix 0, as dialled within most other countries."""
    digits = re.sub(r"\D", "", value)
    least = 10 ** (len(digits) - 2)
    if not 10 <= len(digits) <= 12 or int(digits[1:]) < least:
        return value
    return _refill(value, f"0{least + swap(int(digits[1:]) - least, 9 * least)}")


def _date(value: str, swap: Callable[[int, int], int]) -> str:
    """Day-month-year where that is a date, else month-day-year; either stays what it is."""
    forms = ["%Y-%m-%d"] if value[4] == "-" else [f"%d{value[2]}%m{value[5]}%Y", f"%m{value[2]}%d{value[5]}%Y"]
    for form in forms:
        try:
            day = dt.datetime.strptime(value, form).date().toordinal() - FIRST_DAY
        except ValueError:
            continue
        alike = LATE_DAYS if dt.date.fromordinal(FIRST_DAY + day).day > 12 else EARLY_DAYS
        day = alike[swap(bisect_left(alike, day), len(alike))]
        return dt.date.fromordinal(FIRST_DAY + day).strftime(form)
    return value


def _ssn(value: str, swap: Callable[[int, int], int]) -> str:
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return value
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(swap(place, 898 * 99 * 9999), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _ip(value: str, swap: Callable[[int, int], int]) -> str:
    parts = value.split(".")
    if any(int(x) > 255 or str(int(x)) != x for x in parts):
        return value
    return ".".join(map(str, swap(int.from_bytes(map(int, parts)), 2**32).to_bytes(4)))


def _token(value: str, swap: Callable[[int, int], int]) -> str:
    out = f"{swap(int(value, 16), 16 ** len(value)):0{len(value)}x}"
    return out if value == value.lower() else out.upper()


def _name(value: str, swap: Callable[[int, int], int]) -> str:
    """An e-mail name: small letters, capitals and digits are each permuted among themselves."""
    sets = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")
    where = [next((s for s in sets if c in s), None) for c in value]
    number, size = 0, 1
    for c, s in zip(value, where):
        if s:
            number, size = number * len(s) + s.index(c), size * len(s)
    number, out = swap(number, size), []
    for c, s in zip(reversed(value), reversed(where)):
        if s:
            number, at = divmod(number, len(s))
            c = s[at]
        out.append(c)
    return "".join(reversed(out))


_KINDS = {"card": _card, "iban": _iban, "phone": _phone, "national": _national, "trunk": _trunk, "date": _date, "ssn": _ssn, "ip": _ip, "token": _token, "name": _name}


def pseudonymizer(key: bytes, undo: bool = False) -> Callable[[str], tuple[str, int]]:
    """A function from a text to the text with pseudonyms and the number of values replaced."""
    key = hashlib.blake2b(key).digest()

    @lru_cache(100_000)
    def replaced(kind: str, value: str) -> str:
        return _KINDS[kind](value, lambda n, size, kind=kind: permute(n, size, key, kind, undo))

    def run(text: str) -> tuple[str, int]:
        count = 0

        def swap(kind: str, value: str) -> str:
            nonlocal count
            new = replaced(kind, value)
            count += new != value
            return new

        if "@" in text:
            text = _EMAIL.sub(lambda m: swap("name", m[1]) + m[2], text)
        if _DIGIT.search(text):
            text = _TOKEN.sub(lambda m: swap("token", m[0]), text)
            text = _NUMBER.sub(lambda m: swap(m.lastgroup, m[0]), text)
        return text, count

    return run


def pseudonymize(documents: DataFrame, key: bytes, undo: bool = False, count_name: str = "n_replaced") -> DataFrame:
    """The documents with pseudonyms in `text` and the number of replaced values in `count_name`.

    All other columns are kept; a column named `count_name` is replaced. Null texts stay
    null, with a count of 0. With `undo`, pseudonyms made with the same key are turned
    back into the values they stand for.
    """
    kept = documents.drop(count_name).withColumn("text", F.col("text").cast("string"))

    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = pseudonymizer(key, undo)
        for b in batches:
            at = b.schema.get_field_index("text")
            done = [(None, 0) if not x.is_valid else change(x.as_py()) for x in b.column(at)]
            columns = [*b.columns, pa.array([n for _, n in done], pa.int64())]
            columns[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*b.schema.names, count_name])

    return kept.mapInArrow(run, kept.withColumn(count_name, F.lit(0).cast("long")).schema)


def session_key(spark: SparkSession) -> bytes:
    """The key named in the session's KEY_SETTING; without it, a public key for trials only."""
    return spark.conf.get(KEY_SETTING, "trial key, not secret").encode()


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms, and their number."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(documents, session_key(spark))
