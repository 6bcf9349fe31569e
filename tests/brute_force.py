"""Plain-Python versions of the landed-line rules, written independently of the Spark code.

The CSV scanner walks characters one at a time, with no regular expressions; the JSON
check uses the standard library parser.  Tests run them over whole landed tables and
compare with the Spark jobs.
"""

from __future__ import annotations

import json
import re

HEADER = ["DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count"]
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def as_count(field):
    """Field text as an int when it is an optionally signed 64-bit integer, else None."""
    if field is None or field == "":
        return None
    body = field[1:] if field[0] in "+-" else field
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(field)
    return value if INT64_MIN <= value <= INT64_MAX else None


def csv_text(line: str) -> str:
    text = line[1:] if line.startswith("\ufeff") else line
    return text[:-1] if text.endswith("\r") else text


def scan_csv(text: str):
    """(fields, intact) of one CSV record; fields are unquoted, empty ones None."""
    fields, intact, i, n = [], True, 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                ch = text[j]
                if ch == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(ch)
                j += 1
            if not closed or (j < n and text[j] != ","):
                intact = False
                while j < n and text[j] != ",":
                    j += 1
            value = "".join(buf)
        else:
            j = i
            while j < n and text[j] != ",":
                j += 1
            value = text[i:j]
        fields.append(value if value != "" else None)
        if j >= n:
            break
        i = j + 1
        if i == n:
            fields.append(None)
            break
    return fields, intact


def csv_class(line: str) -> str:
    """blank, header, valid or malformed, blank meaning empty once a final CR is dropped."""
    if (line[:-1] if line.endswith("\r") else line) == "":
        return "blank"
    fields, intact = scan_csv(csv_text(line))
    if intact and fields == HEADER:
        return "header"
    if intact and len(fields) == 3 and (fields[2] is None or as_count(fields[2]) is not None):
        return "valid"
    return "malformed"


def csv_record(line: str, policy: str):
    """(dest, origin, count) of a non-blank line, or None for a blank line."""
    text = csv_text(line)
    if text == "":
        return None
    fields, intact = scan_csv(text)
    if policy == "null_malformed":
        if csv_class(line) != "valid":
            return (None, None, None)
    elif not intact:
        return (None, None, None)
    padded = fields + [None, None, None]
    return (padded[0], padded[1], as_count(padded[2]))


def _reject_constant(name):
    raise ValueError(name)


class _Pairs(list):
    """Members of one parsed JSON object, in order, duplicates kept."""


def json_record(line: str):
    """(dest, origin, count) of a valid JSON line, None if not valid; 'blank' for blank."""
    if line.strip() == "":
        return "blank"
    try:
        pairs = json.loads(line, object_pairs_hook=_Pairs, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(pairs, _Pairs):
        return None
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        return None
    obj = dict(pairs)
    count = obj.get("count")
    if count is not None and (type(count) is not int or not INT64_MIN <= count <= INT64_MAX):
        return None
    for name in ("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME"):
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            return None
    return (obj.get("DEST_COUNTRY_NAME"), obj.get("ORIGIN_COUNTRY_NAME"), count)


def text_record(line: str):
    """(dest, origin, count) of a valid exported line, else None."""
    fields = [f if f != "" else None for f in line.split(",")]
    if len(fields) != 3:
        return None
    if fields[2] is not None and as_count(fields[2]) is None:
        return None
    return (fields[0], fields[1], as_count(fields[2]))


def year_before_summary(file_name: str):
    m = re.search(r"([0-9]{4})-summary", file_name)
    return int(m.group(1)) if m else None


def year_in_dir(dir_name: str):
    m = re.search(r"year=([0-9]{4})", dir_name)
    return int(m.group(1)) if m else None
