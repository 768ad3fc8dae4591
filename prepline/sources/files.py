"""Reading raw files inside tasks: delimited text in pieces, and workbooks sheet by sheet.

Both take a table with one row per file (file_id, content) and return one row per line of the
file.  Nothing is read through the driver, and one bad file never stops the others.

Delimited text of any size is spread over tasks.  A line break may lie inside a quoted cell,
so a file cannot be cut just anywhere; the task that holds the file looks for quoted cells
only, which is far cheaper than reading the cells, and cuts at line breaks outside of them.
The pieces are then read by as many tasks as there are pieces.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE_BYTES = 4 << 20
ROWS_PER_BATCH = 10_000
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# A quoted cell starts a cell; doubled quotes stand for one, and the last cell may be cut off.
QUOTED_CELL = re.compile(rb'(?<![^,\n])"[^"]*+(?:""[^"]*+)*+"?')
LONE_RETURN = re.compile(r"\r(?!\n)")
WORKBOOK_ERRORS = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError,
                   AttributeError, NotImplementedError, RuntimeError, OSError)


def line_cuts(data: bytes, piece: int) -> list[int]:
    """Places right after line breaks outside of quoted cells, about ``piece`` bytes apart."""
    cuts, free = [], 0
    wanted = piece

    def cut_until(end: int) -> None:
        nonlocal wanted
        while wanted < end:
            at = data.find(b"\n", max(wanted, free), end)
            if at < 0:
                return
            cuts.append(at + 1)
            wanted = at + 1 + piece

    if len(data) > piece:
        for cell in QUOTED_CELL.finditer(data):
            cut_until(cell.start())
            free = cell.end()
        cut_until(len(data))
    return [0, *(c for c in cuts if c < len(data)), len(data)]


def read_lines(text: str) -> Iterator[list[str]]:
    """The cells of every line that has any.  Lines end in LF or CRLF; a CR elsewhere is text."""
    csv.field_size_limit(sys.maxsize)
    stand_in = None
    if LONE_RETURN.search(text):
        stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        text = LONE_RETURN.sub(stand_in, text)
    for cells in csv.reader(io.StringIO(text, newline="\n")):
        if cells:
            yield [c.replace(stand_in, "\r") for c in cells] if stand_in else cells


def delimited_rows(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(file_id, piece, place, cells, error) for every line of comma-separated ``files``
    (file_id, content).

    Text is UTF-8, or Latin-1 where the bytes are no valid UTF-8; a byte order mark and empty
    lines are left out.  Pieces and places count from 0.  A file that holds NUL bytes is no
    text: it gives one row with an error.
    """
    kind = files.schema["file_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                data = content.as_buffer().to_pybytes() if content.is_valid else b""
                try:
                    encoding = "utf-8" if data.decode() is not None else None
                except UnicodeDecodeError:
                    encoding = "latin-1"
                if encoding == "utf-8":
                    data = data.removeprefix(BYTE_ORDER_MARK)
                if b"\0" in data:
                    data, encoding = b"", None
                cuts = line_cuts(data, piece_bytes)
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file_id.as_py()], batch["file_id"].type), pa.array([piece], pa.int32()),
                         pa.array([encoding], pa.string()), pa.array([data[start:end]], pa.binary())],
                        ["file_id", "piece", "encoding", "data"])

    def read(batches):
        for batch in batches:
            for file_id, piece, encoding, data in zip(*(batch[c].to_pylist() for c in ("file_id", "piece", "encoding", "data"))):
                if encoding is None:
                    yield row_batch(batch["file_id"].type, file_id, piece, 0, [None], "holds NUL bytes")
                    continue
                rows, first = [], 0
                for cells in read_lines(data.decode(encoding)):
                    rows.append(cells)
                    if len(rows) == ROWS_PER_BATCH:
                        yield row_batch(batch["file_id"].type, file_id, piece, first, rows)
                        first, rows = first + len(rows), []
                if rows:
                    yield row_batch(batch["file_id"].type, file_id, piece, first, rows)

    def row_batch(id_type, file_id, piece, first, rows, error=None):
        n = len(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([file_id] * n, id_type), pa.array([piece] * n, pa.int32()), pa.array(range(first, first + n), pa.int64()),
             pa.array(rows, pa.list_(pa.string())), pa.array([error] * n, pa.string())], ["file_id", "piece", "place", "cells", "error"])

    pieces = files.select("file_id", "content").mapInArrow(cut, f"file_id {kind}, piece int, encoding string, data binary")
    return (pieces.repartition("file_id", "piece")
            .mapInArrow(read, f"file_id {kind}, piece int, place long, cells array<string>, error string"))


def numbered_rows(rows: DataFrame) -> DataFrame:
    """(file_id, row_index, cells) of ``rows`` (file_id, piece, place, cells), counted through
    the pieces of each file.  ``rows`` is read twice, so pass a stored table."""
    earlier = Window.partitionBy("file_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy("file_id", "piece").agg(F.count("*").alias("n"))
              .select("file_id", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return rows.join(pieces, ["file_id", "piece"]).select("file_id", (F.col("place") + F.col("before")).alias("row_index"), "cells")


# ------------------------------------------------------------------ workbooks

def text_of(element) -> str:
    """The text of a shared or inline string; phonetic hints are no part of it."""
    return "".join(t.text or "" for t in element.findall("{*}t") + element.findall("{*}r/{*}t"))


def column_number(reference: str) -> int:
    n = 0
    for letter in reference.rstrip("0123456789"):
        n = n * 26 + ord(letter) - 64
    return n - 1


def sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(name, part) of every sheet in the workbook's own order."""
    links = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    sheets = []
    for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet"):
        target = links[next(v for k, v in sheet.items() if k.endswith("}id"))]
        sheets.append((sheet.get("name"), target[1:] if target.startswith("/") else f"xl/{target}"))
    return sheets


def shared_texts(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    texts = []
    with book.open("xl/sharedStrings.xml") as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith("}si"):
                texts.append(text_of(element))
                element.clear()
    return texts


def sheet_rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[list[str | None]]:
    """The cells of every row that has any; NULL stands for a cell left out."""
    with book.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if not element.tag.endswith("}row"):
                continue
            cells: dict[int, str | None] = {}
            for cell in element.findall("{*}c"):
                value, kind = cell.findtext("{*}v"), cell.get("t")
                if kind == "s" and value is not None:
                    value = shared[int(value)]
                elif kind == "inlineStr":
                    value = text_of(cell.find("{*}is"))
                place = column_number(cell.get("r")) if cell.get("r") else max(cells, default=-1) + 1
                if value is not None:
                    cells[place] = value
            if cells:
                yield [cells.get(k) for k in range(max(cells) + 1)]
            element.clear()


def workbook_rows(files: DataFrame, first_sheet_only: bool = False) -> DataFrame:
    """(file_id, sheet_no, sheet_name, place, cells, error) for every row with cells of the
    workbooks ``files`` (file_id, content).

    Sheets count from 1 in the workbook's order, and each also has a row without place and
    cells, so that empty sheets show.  A damaged workbook has a row with an error, and
    perhaps rows from before the damage.  Sheets are read as streams, in constant memory.
    """
    kind = files.schema["file_id"].dataType.simpleString()

    def read(batches):
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                make = lambda rows: pa.RecordBatch.from_arrays(
                    [pa.array([file_id.as_py()] * len(rows), batch["file_id"].type),
                     *(pa.array(column, kind) for column, kind in zip(zip(*rows), types))], names)
                rows = []
                try:
                    book = zipfile.ZipFile(io.BytesIO(content.as_buffer() if content.is_valid else b""))
                    shared = shared_texts(book)
                    for number, (name, part) in enumerate(sheet_parts(book)[:1 if first_sheet_only else None], start=1):
                        rows.append((number, name, None, None, None))
                        for place, cells in enumerate(sheet_rows(book, part, shared)):
                            rows.append((number, name, place, cells, None))
                            if len(rows) >= ROWS_PER_BATCH:
                                yield make(rows)
                                rows = []
                except WORKBOOK_ERRORS as error:
                    rows.append((None, None, None, None, f"{type(error).__name__}: {error}"))
                if rows:
                    yield make(rows)

    names = ["file_id", "sheet_no", "sheet_name", "place", "cells", "error"]
    types = [pa.int32(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.string()]
    return (files.select("file_id", "content")
            .mapInArrow(read, f"file_id {kind}, sheet_no int, sheet_name string, place long, cells array<string>, error string"))
