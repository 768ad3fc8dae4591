"""Raw files: cutting, reading, rejecting, and files that land later.  All contents are made up."""

from __future__ import annotations

import datetime as dt
import io
import random
import re
import zipfile
from xml.sax.saxutils import escape

import pytest

from prepline.plans.landing import LandedFiles, ingest_landing_files, load_workbook_templates
from prepline.plans.store import CommitLog
from prepline.sources.files import delimited_rows, line_cuts, numbered_rows, read_lines
from prepline.sources.tables import SCHEMAS

NOON = dt.datetime(2024, 5, 1, 12)


def plain_lines(text: str) -> list[list[str]]:
    """Cells of every line that is not empty, one character at a time."""
    rows, cells, cell, quoted, start = [], [], "", False, True
    text = text if text.endswith("\n") else text + "\n"
    k = 0
    while k < len(text):
        c = text[k]
        if quoted:
            if c == '"' and text[k + 1:k + 2] == '"':
                cell, k = cell + '"', k + 1
            elif c == '"':
                quoted = False
            else:
                cell += c
        elif c == '"' and start:
            quoted, start = True, False
        elif c == ",":
            cells, cell, start = [*cells, cell], "", True
        elif c == "\n" or text[k:k + 2] == "\r\n":
            if cells or cell or not start:
                rows.append([*cells, cell])
            cells, cell, start = [], "", True
            k += c == "\r"
        else:
            cell, start = cell + c, False
        k += 1
    return rows


def delimited_text(rng: random.Random, lines: int) -> str:
    cells = ["", "a", "1.5", "é", '"x,y"', '"two\nlines"', '"two\r\nlines"', '"say ""no"""', '""', '"\n\n"', 'half"quote', "a\rb", " "]
    return "".join(rng.choice(("", ",".join(rng.choices(cells, k=rng.randint(1, 5))))) + rng.choice(("\n", "\r\n")) for _ in range(lines))


def workbook(sheets: dict[str, list[list]], shared: bool = True) -> bytes:
    """A small workbook whose parts are numbered against the order of its sheets."""
    texts, parts = [], {}
    for number, (name, rows) in enumerate(reversed(sheets.items()), start=1):
        body = ""
        for r, row in enumerate(rows, start=1):
            cells = ""
            for c, value in enumerate(row):
                at = f"{chr(65 + c)}{r}"
                if isinstance(value, str) and shared:
                    cells += f'<c r="{at}" t="s"><v>{len(texts)}</v></c>'
                    texts.append(value)
                elif isinstance(value, str):
                    cells += f'<c r="{at}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                elif value is not None:
                    cells += f'<c r="{at}"><v>{value}</v></c>'
            body += f'<row r="{r}">{cells}</row>' if cells else ""
        parts[name] = (number, f'<worksheet xmlns="urn:main"><sheetData>{body}</sheetData></worksheet>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        listed = "".join(f'<sheet name="{escape(n)}" r:id="r{parts[n][0]}"/>' for n in sheets)
        z.writestr("xl/workbook.xml", f'<workbook xmlns="urn:main" xmlns:r="urn:rel"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{n}" Target="worksheets/sheet{n}.xml"/>' for n, _ in parts.values())
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="urn:pkg">{links}</Relationships>')
        for n, xml in parts.values():
            z.writestr(f"xl/worksheets/sheet{n}.xml", xml)
        items = "".join(f"<si><r><t>{escape(t[:1])}</t></r><r><t>{escape(t[1:])}</t></r><rPh><t>hint</t></rPh></si>" for t in texts)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="urn:main">{items}</sst>')
    return out.getvalue()


def land(spark, folder, files) -> str:
    spark.createDataFrame([(i, n, at, bytearray(c)) for i, n, at, c in files], SCHEMAS["landing_files"]).write.mode("append").parquet(f"{folder}/landing_files.parquet")
    return str(folder)


def test_lines_equal_plain_reading():
    rng = random.Random(5)
    for _ in range(300):
        text = delimited_text(rng, 8)
        assert list(read_lines(text)) == plain_lines(text)
    assert list(read_lines('a,"open\nend')) == [["a", "open\nend"]]


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_cuts_keep_lines_whole(piece):
    rng = random.Random(piece)
    for _ in range(200):
        data = delimited_text(rng, 12).encode()
        cuts = line_cuts(data, piece)
        parts = [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        assert "".join(parts).encode() == data
        assert sum((plain_lines(p) for p in parts if p), []) == plain_lines(data.decode())


def test_pieces_are_numbered_through(spark, tmp_path):
    rng = random.Random(9)
    texts = {i: delimited_text(rng, rng.choice((0, 3, 400))) for i in range(6)}
    files = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in texts.items()], "file_id long, content binary")
    delimited_rows(files, piece_bytes=500).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert rows.agg({"piece": "max"}).first()[0] > 3
    found = {(r["file_id"], r["row_index"]): r["cells"] for r in numbered_rows(rows).collect()}
    assert found == {(i, k): cells for i, t in texts.items() for k, cells in enumerate(plain_lines(t))}


def test_ingest_rejects_and_continues(spark, tmp_path):
    good = workbook({"First": [["h 1", "h2"], [], [1.50, None, "x & y", ""]], "Second": [["other"]]})
    bad_text = workbook({"S": [["h"]]}).replace(b"sharedStrings", b"sharedStringz")
    files = [(1, "a.b.CSV", NOON, "\ufeffé,b\r\n\r\n1\n".encode()), (2, "latin.csv", NOON, "é,b\n".encode("latin-1")), (3, "none.csv", NOON, b"\n\r\n"),
             (4, "empty.csv", NOON, b""), (5, "book.XLSX", NOON, good), (6, "cut.xlsm", NOON, good[:-30]), (7, "x.csv.bak", NOON, b"a,b\n"),
             (8, "no dot", NOON, b"a"), (9, "blank.xlsx", NOON, workbook({"Empty": [], "Full": [["h"]]})), (10, "lost.xlsx", NOON, bad_text),
             (11, "nul.csv", NOON, b"a\0b\n"), (12, "inline.xlsx", NOON, workbook({"S": [["h"], [None, 2]]}, shared=False))]
    data, out = land(spark, tmp_path / "in", files), f"{tmp_path}/out"
    expected = {(1, 0, ("é", "b")), (1, 1, ("1",)), (2, 0, ("é", "b")), (5, 0, ("h 1", "h2")), (5, 1, ("1.5", None, "x & y", "")),
                (12, 0, ("h",)), (12, 1, (None, "2"))}
    rows = lambda df: sorted(((r[0], r[1], tuple(r[2])) for r in df.collect()), key=str)
    assert rows(ingest_landing_files(spark, data, out)) == sorted(expected, key=str)
    states = {r["file_id"]: (r["status"], r["reason"], r["rows"]) for r in LandedFiles(spark, out).files().collect()}
    assert states == {1: ("loaded", None, 1), 2: ("loaded", None, 0), 5: ("loaded", None, 1), 12: ("loaded", None, 1),
                      **{i: ("rejected", "unreadable", None) for i in (3, 4, 6, 9, 10, 11)}, **{i: ("rejected", "unsupported", None) for i in (7, 8)}}
    assert {(r["file_id"], r["ordinal"]): r["header"] for r in LandedFiles(spark, out).headers().filter("file_id = 5").collect()} == {(5, 1): "h 1", (5, 2): "h2"}
    # A later file is added; the others are not read again, even by a run after one that stopped half-way.
    land(spark, tmp_path / "in", [(20, "late.csv", NOON, b"h\nv\n")])
    CommitLog(spark, out).write("rows-99999999999999999999", spark.createDataFrame([(20, 0, ["left over"])], "file_id long, row_index long, cells array<string>"))
    again = sorted(expected | {(20, 0, ("h",)), (20, 1, ("v",))}, key=str)
    assert rows(ingest_landing_files(spark, data, out)) == again
    assert rows(ingest_landing_files(spark, data, out)) == again


def test_workbook_templates(spark, tmp_path):
    books = {
        1: {"Target header": [["Field"], [""]], "Data": [[None, ""], ["a", None, 7], [""], ["b"], ["", "c"]]},
        2: {"Notes": [["x"]], "Target header": [["Field", "Unit"], ["site", "u"], [None, "mg"], ["site"], ["value"]], "Nothing": []},
        3: {"Target header": [["Field"], ["later"]]}, 4: {"target header": [["Field"], ["name differs"]]},
    }
    files = [(i, f"{i}.xlsx", NOON + dt.timedelta(hours=i), workbook(b)) for i, b in books.items()] + [(5, "5.xlsm", NOON, b"PK"), (6, "6.csv", NOON, b"a")]
    data, out = land(spark, tmp_path / "in", files), f"{tmp_path}/out"
    found = {(r["file_id"], r["sheet_no"]): tuple(r)[2:] for r in load_workbook_templates(spark, data, out).collect()}
    assert found == {
        (1, 1): ("Target header", ["Field"], 0, []), (1, 2): ("Data", ["a", "7"], 2, None), (2, 1): ("Notes", ["x"], 0, None),
        (2, 2): ("Target header", ["Field", "Unit"], 4, ["site", "site", "value"]), (2, 3): ("Nothing", [], 0, None),
        (3, 1): ("Target header", ["Field"], 1, ["later"]), (4, 1): ("target header", ["Field"], 1, None)}
    log = CommitLog(spark, out)
    assert {r["file_id"]: r["template"] for r in log.read("templates").collect()} == {1: "empty", 2: "valid", 3: "valid", 4: "missing", 5: "unreadable"}
    assert [tuple(r) for r in log.read("target_headers").orderBy("ordinal").collect()] == [(2, 1, "site"), (2, 2, "site"), (2, 3, "value")]


def test_given_files(spark, sf001, tmp_path):
    rows = ingest_landing_files(spark, sf001, f"{tmp_path}/out").collect()
    contents = {r["file_id"]: bytes(r["content"]) for r in spark.read.parquet(f"{sf001}/landing_files.parquet").collect() if re.search(r"(?i)\.csv$", r["file_name"])}
    expected = {}
    for i, data in contents.items():
        try:
            text = data.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = data.decode("latin-1")
        expected |= {(i, k): cells for k, cells in enumerate(plain_lines(text) if text else [])}
    assert {(r["file_id"], r["row_index"]): r["cells"] for r in rows if r["file_id"] in contents} == expected
    assert {r["file_id"] for r in rows} - set(contents)
