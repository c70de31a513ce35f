"""A plain, character-by-character reading of dump lines, used as an
independent check of the Spark extraction."""

from __future__ import annotations

import re

WS = " \t\r\n\f\v"
WIDTHS = {"hotels": 8, "flights": 13, "customers": 5}
ESCAPES = {"r": "\r", "n": "\n", "t": "\t"}
HEADER = re.compile(r"^\s*INSERT\s+INTO\s+(`[^`]+`|[A-Za-z_][A-Za-z0-9_$]*)\s*\(([^()]*)\)\s*VALUES\s*$",
                    re.I | re.S)


class Fail(Exception):
    pass


def _skip(s, i):
    while i < len(s) and s[i] in WS:
        i += 1
    return i


def _word(s, i, word):
    if s[i:i + len(word)].upper() != word:
        raise Fail
    return i + len(word)


def _field(s, i):
    if i < len(s) and s[i] == "'":
        out, i = [], i + 1
        while True:
            if i >= len(s):
                raise Fail
            c = s[i]
            if c == "\\":
                if i + 1 >= len(s):
                    raise Fail
                out.append(ESCAPES.get(s[i + 1], s[i + 1]))
                i += 2
            elif c == "'":
                if i + 1 < len(s) and s[i + 1] == "'":
                    out.append("'")
                    i += 2
                else:
                    return "".join(out), i + 1
            else:
                out.append(c)
                i += 1
    j = i
    while j < len(s) and s[j] not in ",'()" and s[j] not in WS:
        j += 1
    if j == i:
        raise Fail
    tok = s[i:j]
    return (None if tok.upper() == "NULL" else tok), j


def _tuple(s, i):
    if i >= len(s) or s[i] != "(":
        raise Fail
    i = _skip(s, i + 1)
    fields = []
    while True:
        v, i = _field(s, i)
        fields.append(v)
        i = _skip(s, i)
        if i < len(s) and s[i] == ",":
            i = _skip(s, i + 1)
            continue
        if i < len(s) and s[i] == ")":
            return fields, i + 1
        raise Fail


def parse_row_statement(line):
    """(table, [fields, ...]) or None."""
    try:
        i = _skip(line, 0)
        i = _word(line, i, "INSERT")
        if i >= len(line) or line[i] not in WS:
            raise Fail
        i = _word(line, _skip(line, i), "INTO")
        if i >= len(line) or line[i] not in WS:
            raise Fail
        i = _skip(line, i)
        m = re.match(r"`[^`]+`|[A-Za-z_][A-Za-z0-9_$]*", line[i:])
        if not m:
            raise Fail
        name = m.group(0).replace("`", "")
        i = _skip(line, i + m.end())
        i = _skip(line, _word(line, i, "VALUES"))
        tuples = []
        while True:
            t, i = _tuple(line, i)
            tuples.append(t)
            i = _skip(line, i)
            if i < len(line) and line[i] == ",":
                i = _skip(line, i + 1)
                continue
            break
        if i >= len(line) or line[i] != ";":
            raise Fail
        if _skip(line, i + 1) != len(line):
            raise Fail
        return name, tuples
    except Fail:
        return None


def parse_tuple_line(line):
    try:
        i = _skip(line, 0)
        t, i = _tuple(line, i)
        i = _skip(line, i)
        if i >= len(line) or line[i] not in ",;":
            raise Fail
        if _skip(line, i + 1) != len(line):
            raise Fail
        return t
    except Fail:
        return None


def read(lines):
    """(rows, batches, rejects) as the dump extraction defines them."""
    rows, batches, rejects = [], [], []
    by_file = {}
    for f, n, text in lines:
        by_file.setdefault(f, []).append((n, text))
    for f, items in by_file.items():
        items.sort()
        header = None
        for n, text in items:
            h = HEADER.match(text)
            if h:
                cols = [re.sub(r"[\s`]", "", c) for c in h.group(2).split(",")]
                header = (n, h.group(1).replace("`", ""), cols)
                continue
            if header is not None:
                hn, table, cols = header
                fields = parse_tuple_line(text)
                if fields is None:
                    rejects.append((f, n, None, "unparsable"))
                elif len(fields) != len(cols) or len(set(cols)) != len(cols):
                    rejects.append((f, n, None, "field_count"))
                else:
                    batches.append((f, n, table, hn, dict(zip(cols, fields))))
                if re.search(r";\s*$", text):
                    header = None
                continue
            if re.match(r"^\s*INSERT\s+INTO\b", text, re.I | re.S) and not re.match(
                    r"^\s*INSERT\s+INTO\s+(`[^`]+`|[A-Za-z_][A-Za-z0-9_$]*)\s*\(", text, re.I | re.S):
                parsed = parse_row_statement(text)
                if parsed is None:
                    rejects.append((f, n, None, "unparsable"))
                    continue
                table, tuples = parsed
                for k, t in enumerate(tuples, start=1):
                    rows.append((f, n, k, table, t))
                    if WIDTHS.get(table) != len(t):
                        rejects.append((f, n, k, "field_count"))
    return rows, batches, rejects
