"""Brute-force reference implementations of rules that the library implements more efficiently."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%d/%m/%Y",
}


def timestamp(text: str) -> datetime | None:
    for pattern, date_format in _DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                parsed = datetime.strptime(text, date_format)
            except ValueError:
                return None
            return parsed if 1678 <= parsed.year <= 2261 else None
    return None


def parse_decimal(text: str, precision: int, scale: int) -> Decimal | None:
    limit = 10 ** (precision - scale)
    if not _NUMBER_PATTERN.fullmatch(text) or Decimal(text).copy_abs() >= limit:
        return None
    rounded = Decimal(text).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=60)
    )
    return rounded if abs(rounded) < limit else None


def parse_integer(text: str) -> int | None:
    if not _NUMBER_PATTERN.fullmatch(text) or not -(2**63) <= Decimal(text) < 2**63:
        return None
    return int(Decimal(text)) if Decimal(text) == int(Decimal(text)) else None


def _ratio(a: str, b: str) -> float:
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
    return 200 * row[-1] / (len(a) + len(b))


def _partial_ratio(a: str, b: str) -> float:
    ratios = []
    for shorter, longer in ((a, b), (b, a)):
        n = len(shorter)
        if n <= len(longer):
            substrings = [longer[i : i + n] for i in range(len(longer) - n + 1)]
            substrings += [
                affix for k in range(1, n) for affix in (longer[:k], longer[-k:])
            ]
            ratios += [_ratio(shorter, substring) for substring in substrings]
    return max(ratios)


def similarity(a: str, b: str) -> float:
    sorted_a, sorted_b = (" ".join(sorted(text.split())) for text in (a, b))
    common_tokens = sorted(set(a.split()) & set(b.split()))
    diff_a, diff_b = (sorted(set(text.split()) - set(common_tokens)) for text in (a, b))
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        common, combined_a, combined_b = (
            " ".join(common_tokens + diff) for diff in ([], diff_a, diff_b)
        )
        token_set_ratio = max(
            _ratio(common, combined_a),
            _ratio(common, combined_b),
            _ratio(combined_a, combined_b),
        )
        return round(
            max(
                _ratio(a, b), 0.95 * _ratio(sorted_a, sorted_b), 0.95 * token_set_ratio
            ),
            6,
        )
    scale = 0.9 if length_ratio <= 8 else 0.6
    partial_token_ratio = (
        100
        if common_tokens
        else max(
            _partial_ratio(sorted_a, sorted_b),
            _partial_ratio(" ".join(diff_a), " ".join(diff_b)),
        )
    )
    return round(
        max(
            _ratio(a, b),
            scale * _partial_ratio(a, b),
            0.95 * scale * partial_token_ratio,
        ),
        6,
    )


def parse_csv_records(content: bytes) -> tuple[str, list[list[str]]] | None:
    """Parse a CSV file character by character. Return its encoding and records, or None if it is unreadable."""
    body = content.removeprefix(b"\xef\xbb\xbf")
    try:
        encoding, text = "utf-8", body.decode()
    except UnicodeDecodeError:
        encoding, text = "latin-1", body.decode("latin-1")
    records = []
    fields = [""]
    line_start = 0
    field_start = 0
    in_quotes = False
    i = 0
    while i <= len(text):
        char = text[i : i + 1]
        if in_quotes:
            if not char:
                return None
            if char != '"' or text.startswith('""', i):
                fields[-1] += char
                i += char == '"'
            else:
                in_quotes = False
        elif char in ("", "\n") or text.startswith("\r\n", i):
            if text[line_start:i].strip(" \t"):
                records.append(fields)
            i += char == "\r"
            fields = [""]
            line_start = i + 1
            field_start = i + 1
        elif char == ",":
            fields, field_start = [*fields, ""], i + 1
        elif char == '"' and i == field_start:
            in_quotes = True
        else:
            fields[-1] += char
        i += 1
    return (
        (encoding, records)
        if records and max(map(len, records)) == len(records[0])
        else None
    )
