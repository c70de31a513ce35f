"""Hand-written inserts, compared with a plain line-by-line reading."""

import re

import pytest

from tests.conftest import data_set
from tests.plain_dump_reader import Fail, _skip, _tuple
from wayfare.sources.scripts import insert_lines, script_rejects, script_rows
from wayfare.sources.tables import Tables

HEADER = re.compile(r"\s*INSERT\s+INTO\s+(`[^`]+`|[A-Za-z_][\w$]*)\s*\(([^()]*)\)\s*VALUES(?![\w$])(.*)", re.I | re.S)


def line_tuples(text):
    """The tuples on one line; None if it holds anything else."""
    tuples, i = [], _skip(text, 0)
    try:
        while i < len(text) and text[i] == "(":
            fields, i = _tuple(text, i)
            tuples.append(fields)
            i = _skip(text, i)
            following = _skip(text, i + 1)
            if text[i:i + 1] != "," or text[following:following + 1] != "(":
                break
            i = following
    except Fail:
        return None
    return tuples if text[i:].strip() in ("", ",", ";") else None


def plain_reading(lines):
    """(rows, rejects) of the lines of one file, read one after the other."""
    rows, rejects = [], []
    in_comment, inside, header = False, False, None
    for n, text in sorted(lines):
        bare = text.strip()
        if in_comment or bare.startswith(("/*", "#", "--")):
            in_comment = (in_comment or bare.startswith("/*")) and "*/" not in bare
            continue
        found = HEADER.fullmatch(text) if header is None else None
        if found:
            header = found.group(1).strip("`"), [re.sub(r"[\s`]", "", c) for c in found.group(2).split(",")]
        inside = inside or bool(re.match(r"\s*INSERT\s+INTO\b", text, re.I))
        if inside:
            tuples = None if header is None else line_tuples(found.group(3) if found else text)
            if tuples is None and bare:
                rejects.append((n, None))
            for k, fields in enumerate(tuples or [], 1):
                if len(fields) == len(header[1]):
                    rows.append((n, k, header[0], dict(zip(header[1], fields))))
                else:
                    rejects.append((n, k))
        if bare.endswith(";"):
            inside, header = False, None
    return rows, rejects


def spark_reading(lines):
    inserts = insert_lines(lines)
    rows = [tuple(r) for r in script_rows(inserts).collect()]
    return sorted(rows, key=lambda r: r[:3]), sorted([tuple(r)[:3] for r in script_rejects(inserts).collect()], key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_scripts_equal_a_plain_reading(spark, name):
    lines = Tables(spark, data_set(name)).script_lines
    files = {}
    for f, n, text in lines.collect():
        files.setdefault(f, []).append((n, text))
    rows, rejects = [], []
    for f, part in files.items():
        good, bad = plain_reading(part)
        rows += [(f, *r) for r in good]
        rejects += [(f, *r) for r in bad]
    got_rows, got_rejects = spark_reading(lines)
    assert got_rows == sorted(rows, key=lambda r: r[:3]) and len(rows) > 100
    assert got_rejects == sorted(rejects, key=str)


def test_comments_statements_and_rejects(spark):
    # A script made up for the test.
    text = """INSERT INTO `Cities` (cit_name, `id_country`) VALUES ('Oslo', 1), ('a;b', 2),
# ('not', 'a row');
/* INSERT INTO cities (cit_name) VALUES
('off');
*/ ('also off', 1);
-- ;

('Rome # 1', NULL), ('x')
;
('outside', 1);
insert into buses(driver_id)values(1);
INSERT INTO buses VALUES (1);
INSERT INTO buses (driver_id) VALUES (2), oops,
(3);
/* one line */
INSERT INTO hotels
(4);
INSERT INTO buses (driver_id) VALUES
INSERT INTO buses (driver_id) VALUES (5);"""
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(text.split("\n"), 1)],
                                  "file_name string, line_no long, line string")
    rows, rejects = spark_reading(lines)
    assert [(r[1], r[2], r[3], r[4]) for r in rows] == [
        (1, 1, "Cities", {"cit_name": "Oslo", "id_country": "1"}), (1, 2, "Cities", {"cit_name": "a;b", "id_country": "2"}),
        (8, 1, "Cities", {"cit_name": "Rome # 1", "id_country": None}), (11, 1, "buses", {"driver_id": "1"}),
        (14, 1, "buses", {"driver_id": "3"})]
    assert sorted(r[1:] for r in rejects if r[2] is None) == [(12, None), (13, None), (16, None), (17, None), (19, None)]
    assert [r[1:] for r in rejects if r[2]] == [(8, 2)]
    assert spark_reading(lines.limit(0)) == ([], [])
