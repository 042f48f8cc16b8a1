"""Parser for the stored cell values of an XLSX file (ECMA-376), for which Spark has no reader.

This module only decodes bytes into rows. Shared string lookup, header handling, trimming, type
casting and validation are done in Spark.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser

# The last column supported by XLSX is XFD.
_MAX_COLUMNS = 16_384
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 1 << 16
_OBJECT_BYTES = 64


class Entry(NamedTuple):
    """A shared string (with `text` set) or a sheet row. Each type is numbered separately from 0.

    A row's `cells` omit trailing empty cells. Cells that reference a shared string are None, and
    `shared` holds a (cell index, shared string index) pair for each of them.
    """

    number: int
    text: str | None = None
    sheet_name: str | None = None
    row_no: int | None = None
    cells: Sequence[str | None] = ()
    shared: Sequence[tuple[int, int]] = ()


def read_entries(file: BinaryIO) -> Iterator[Entry]:
    """Yield all shared strings, then all sheet rows. An empty sheet yields one empty row.

    The file is streamed rather than held in memory, so it can be any size. ZIP and XML parser
    errors propagate if it is not a valid workbook.
    """
    with zipfile.ZipFile(file) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        num_strings, row_counter = 0, itertools.count()
        if strings_part := dict(relationships.values()).get("sharedStrings"):
            for num_strings, item in enumerate(
                _iter_elements(archive, strings_part, "si"), start=1
            ):
                yield Entry(num_strings - 1, _text(item))
        for sheet in _iter_elements(archive, workbook_part, "sheets", "sheet"):
            attrs = {_local_name(key): value for key, value in sheet.attrib.items()}
            row_no = 0
            for row in _iter_elements(
                archive, relationships[attrs["id"]][1], "sheetData", "row"
            ):
                row_no = int(row.get("r", row_no + 1))
                if row_no.bit_length() > 31:
                    raise ValueError(f"{row_no} is no row")
                yield Entry(
                    next(row_counter),
                    None,
                    attrs["name"],
                    row_no,
                    *_cells(row, num_strings),
                )
            if row_no == 0:
                yield Entry(next(row_counter), None, attrs["name"], 1)
        if next(row_counter) == 0:
            raise ValueError("it has no sheets")


def batch_entries(entries: Iterable[Entry], batch_bytes: int) -> Iterator[list[Entry]]:
    """Yield batches of roughly `batch_bytes`, estimating size from cell count and text length."""
    batch, size = [], 0
    for entry in entries:
        batch.append(entry)
        size += _OBJECT_BYTES * (1 + len(entry.shared)) + 8 * len(entry.cells)
        size += len(entry.text or "") + sum(map(len, filter(None, entry.cells)))
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of `part`, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            rel.attrib["Type"].rpartition("/")[2],
            posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/"),
        )
        for rel in _iter_elements(
            archive, posixpath.join(folder, f"_rels/{name}.rels"), "Relationship"
        )
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, *path: str
) -> Iterator[Element]:
    """Stream the elements at `path` below a part's root, discarding each once it is yielded."""
    *parent_tags, tag = (f"{{*}}{step}" for step in path)
    builder = TreeBuilder()
    # The parser only returns its tree on close, so use a wrapper root to access it while parsing.
    document = builder.start("document", {})
    parser, has_more = XMLParser(target=builder), True
    with archive.open(part) as stream:
        while has_more:
            if has_more := bool(chunk := stream.read(_CHUNK_BYTES)):
                parser.feed(chunk)
            else:
                parser.close()
            for parent in document.findall("/".join(["*", *parent_tags])):
                elements = parent.findall(tag)
                parent[:] = [elements.pop()] if has_more and elements else []
                yield from elements


def _cells(
    row: Element, num_strings: int
) -> tuple[list[str | None], list[tuple[int, int]]]:
    namespace = row.tag.removesuffix("row")
    values, column_no = {}, 0
    for cell in row.findall(f"{namespace}c"):
        address = cell.get("r")
        column_no = (
            _column_number(address.rstrip("0123456789")) if address else column_no + 1
        )
        if (value := _parse_cell_value(cell, namespace)) is not None:
            values[column_no - 1] = value
    cells = [None] * (max(values, default=-1) + 1)
    shared_refs = []
    for index, value in values.items():
        if isinstance(value, str):
            cells[index] = value
        elif 0 <= value < num_strings:
            shared_refs.append((index, value))
        else:
            raise IndexError(f"there is no shared string {value}")
    return cells, shared_refs


def _parse_cell_value(cell: Element, namespace: str) -> str | int | None:
    """Return a cell's text or shared string index, or None for an empty or error cell."""
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        inline = cell.find(f"{namespace}is")
        return None if inline is None else _text(inline)
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return int(raw_value)
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    return _unescape(raw_value) if cell_type == "str" else raw_value


def _text(element: Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic hints."""
    parents = [element, *(child for child in element if _local_name(child.tag) == "r")]
    text_nodes = (
        child for parent in parents for child in parent if _local_name(child.tag) == "t"
    )
    return _unescape("".join(node.text or "" for node in text_nodes))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"{letters!r} is no column")
    return number
