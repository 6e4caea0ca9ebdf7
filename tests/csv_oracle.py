"""A plain-Python reading of the CSV export rules, for checking the Spark parser.

It walks every line character by character, independently of the regular
expressions the library uses.
"""

from __future__ import annotations

import datetime as dt
import re

NAMES = ["courseid", "userid", "num_week", "s_all", "s_all_avg", "s_course_viewed",
         "s_course_viewed_avg", "s_q_attempt_viewed", "s_q_attempt_viewed_avg",
         "s_a_course_module_viewed", "s_a_course_module_viewed_avg",
         "s_a_submission_status_viewed", "s_a_submission_status_viewed_avg", "namer_level",
         "name_vatt", "depart", "name_osno", "name_formopril", "leveled", "num_sem", "kurs",
         "date_vatt"]
KINDS = {n: "int" for n in NAMES}
KINDS.update({n: "double" for n in NAMES if n.endswith("_avg")})
KINDS["name_vatt"] = "string"
KINDS["date_vatt"] = "date"
HEADER = ",".join(NAMES)


def split(text):
    """Fields of one record (None for bare empty), or 'quote' on bad quoting."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return "quote"
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i < n and text[i] != ",":
                return "quote"
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return "quote"
                j += 1
            fields.append(text[i:j] if j > i else None)
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


def parse_int(s):
    if not re.fullmatch(r" *[+-]?[0-9]+ *", s):
        return None
    v = int(s.strip())
    return v if -2**31 <= v < 2**31 else None


def parse_decimal(s):
    t = s.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def parse_date(s):
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


PARSERS = {"int": parse_int, "double": parse_decimal, "date": parse_date}


def records(lines):
    """(file_name, line_no, fields-or-error) for every data line."""
    for file_name, line_no, line, received_at in lines:
        text = line
        if line_no == 1 and text.startswith("﻿"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if line_no == 1 or text == "" or text == HEADER:
            continue
        yield file_name, line_no, received_at, split(text)


def check(fields):
    """(typed values, None) or (None, (reason, column))."""
    if fields == "quote":
        return None, ("quote", None)
    if len(fields) != len(NAMES):
        return None, ("width", None)
    typed = []
    for name, text in zip(NAMES, fields):
        kind = KINDS[name]
        if text is None or kind == "string":
            typed.append(text)
            continue
        value = PARSERS[kind](text)
        if value is None:
            return None, ({"int": "integer", "double": "decimal", "date": "date"}[kind], name)
        typed.append(value)
    return typed, None


def evaluate(lines):
    """Accepted typed rows, line errors and staged text rows."""
    errors, staged, good, bad_files = [], [], [], set()
    for file_name, line_no, received_at, fields in records(lines):
        if fields != "quote" and len(fields) == len(NAMES):
            staged.append((file_name, line_no, *fields))
        typed, error = check(fields)
        if error:
            errors.append((file_name, line_no, *error))
            bad_files.add(file_name)
        else:
            good.append((file_name, line_no, received_at, typed))
    accepted = [(f, ln, r, *t) for f, ln, r, t in good if f not in bad_files]
    return accepted, errors, staged
