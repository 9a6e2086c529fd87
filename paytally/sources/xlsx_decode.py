"""Stream cell values from xlsx bytes (ECMA-376) within a Spark task.

This module only decodes cells. Header detection and amount parsing happen downstream in Spark.
"""

import io
import posixpath
import re
import struct
import sys
import zipfile
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from functools import lru_cache, partial
from itertools import chain, islice, repeat
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

# Each record is a sheet row or, if row_idx is null, a file status row with its sheet names or error.
# An unreadable file's status row has sheet set if rows were emitted before decoding failed.
DECODED_SCHEMA = (
    "file_id bigint, sheet string, row_idx int, sheet_names array<string>, fault string, "
    "cells array<struct<kind: string, text: string, num: double>>"
)

_CELLS_PER_BATCH = 250_000
_CHARACTERS_PER_BATCH = 1 << 24
_OPEN_PAGES = 1024
_REMEMBERED_PARTS = 256
_SHEET_COLUMNS = 1 << 14
_CHUNK_BYTES = 1 << 16
_INFLATE_ONCE_BYTES = 1 << 24
_MATCH_AT_ONCE_BYTES = 1 << 22
_ZIP_HEADER = "<4s22xHH"
_ZIP_HEADER_BYTES = struct.calcsize(_ZIP_HEADER)
_ZIP_UNSUPPORTED_FLAGS = 0x61
_EMPTY = ("empty", None, None)
_DAY_ZERO = datetime(1899, 12, 30)
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MERGED_RANGE = re.compile(
    r"""<(?:\w+:)?mergeCell\s+ref=["']([A-Z]+)(\d+):([A-Z]+)(\d+)["']"""
)

# Fast-path patterns for typical shared strings and cells. They only match well-formed XML whose text
# needs no unescaping or normalization. Cell capture groups mirror ``_parse_cell_fields``.
_VERBATIM = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]*+"
_PLAIN_TEXT = rf'<t(?:>| xml:space="preserve">)({_VERBATIM})</t>'
_PLAIN_STRING = re.compile(f"<si>{_PLAIN_TEXT}</si>")
_PLAIN_CELL = re.compile(
    '<c r="([A-Z]++)[0-9]++"(?: s="([0-9]++)"|)(?: t="([a-zA-Z]++)"|)'
    f"(?:>(?:<f>{_VERBATIM}</f>|)(?:<v>({_VERBATIM})</v>|<is>{_PLAIN_TEXT}</is>|)</c>|/>)"
)
_PLACEHOLDER = "\ufdd0"


def decode_batches(
    batches: Iterator[pa.RecordBatch], keep_digits: bool = False
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``(file_id, sheets, content)`` into batches of ``DECODED_SCHEMA``.

    Decodes the first of ``sheets`` present in each file, or all sheets if ``sheets`` is null. With
    ``keep_digits``, numeric cells also keep their raw text, for amounts that exceed double
    precision. Sheets are streamed row by row, and there is no file size limit.
    """
    rows, cells, offsets, char_count = [], [], [0], 0
    open_workbook = partial(
        _Workbook,
        keep_digits=keep_digits,
        parse_small=lru_cache(_REMEMBERED_PARTS)(
            lambda parse, data: parse(io.BytesIO(data))
        ),
        inflate=lru_cache(_REMEMBERED_PARTS)(_inflate),
        resolve=lru_cache(_REMEMBERED_PARTS)(_resolve),
        column_of=lru_cache(_SHEET_COLUMNS)(_column_index),
    )
    for batch in batches:
        for file_id, sheets, content in zip(
            batch["file_id"].to_pylist(), *batch.columns[1:]
        ):
            decoded = _decode_file(open_workbook, content.as_py(), sheets.as_py())
            for sheet, row_idx, sheet_names, error_message, row_cells in decoded:
                rows.append((file_id, sheet, row_idx, sheet_names, error_message))
                cells += row_cells
                offsets.append(len(cells))
                char_count += sum([len(text) for _, text, _ in row_cells if text])
                if (
                    len(cells) + len(rows) >= _CELLS_PER_BATCH
                    or char_count > _CHARACTERS_PER_BATCH
                ):
                    yield _to_arrow(rows, cells, offsets)
                    rows, cells, offsets, char_count = [], [], [0], 0
    if rows:
        yield _to_arrow(rows, cells, offsets)


def _decode_file(
    open_workbook: Callable[[bytes], "_Workbook"],
    content: bytes,
    choices: list[str] | None,
) -> Iterator[tuple]:
    last_emitted_sheet = None
    try:
        workbook = open_workbook(content)
        selected_sheet = next(
            (sheet for sheet in choices or () if sheet in workbook.sheets), None
        )
        for sheet, part in workbook.sheets.items():
            if choices is not None and sheet != selected_sheet:
                workbook.verify(part)
                continue
            for row_idx, cells in workbook.rows(part):
                last_emitted_sheet = sheet
                yield sheet, row_idx, None, None, cells
    except MemoryError:
        raise
    except Exception as error:
        # Malformed input can raise many different zip, zlib and XML errors; all mean it is unreadable.
        yield last_emitted_sheet, None, None, f"{type(error).__name__}: {error}", []
    else:
        yield None, None, list(workbook.sheets), None, []


def _to_arrow(
    rows: list[tuple], cells: list[tuple], offsets: list[int]
) -> pa.RecordBatch:
    string_type = pa.string()
    cell_type = pa.struct(
        {"kind": string_type, "text": string_type, "num": pa.float64()}
    )
    row_fields = {
        "file_id": pa.int64(),
        "sheet": string_type,
        "row_idx": pa.int32(),
        "sheet_names": pa.list_(string_type),
        "fault": string_type,
    }
    batch = pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(row_fields)))
    return batch.append_column(
        "cells", pa.ListArray.from_arrays(offsets, pa.array(cells, cell_type))
    )


class _PagedStringTable:
    """A shared string table stored in compressed pages to keep memory use near its on-disk size.

    Decompressed pages are held in an LRU cache. Strings are delimited by NUL, which cannot appear
    in XML.
    """

    def __init__(self, texts: Iterator[str]) -> None:
        pages, page_bytes = [], 0
        self._starts, self._last_page = [0], []
        for text in texts:
            self._last_page.append(text)
            if (page_bytes := page_bytes + sys.getsizeof(text)) >= _CHUNK_BYTES:
                pages.append(
                    zlib.compress("\0".join(self._last_page).encode(), level=1)
                )
                self._starts.append(self._starts[-1] + len(self._last_page))
                self._last_page, page_bytes = [], 0

        @lru_cache(_OPEN_PAGES)
        def decompress_page(number: int) -> list[str]:
            return zlib.decompress(pages[number]).decode().split("\0")

        self._open_page = decompress_page

    def __getitem__(self, number: int) -> str:
        if number >= self._starts[-1]:
            return self._last_page[number - self._starts[-1]]
        page_idx = bisect_right(self._starts, number) - 1
        return self._open_page(page_idx)[number - self._starts[page_idx]]


class _Workbook:
    """A reader for one xlsx file. The injected callables are memoized and shared across files.

    Files from the same application or template have identical metadata parts, which account for
    about half the decoding work for a short sheet.
    """

    def __init__(
        self,
        content: bytes,
        keep_digits: bool,
        parse_small: Callable,
        inflate: Callable[[bytes, int], tuple],
        resolve: Callable[[str, str, str], tuple[str, str]],
        column_of: Callable[[str], int],
    ) -> None:
        self._content = content
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._offsets = sorted(
            [entry.header_offset for entry in self._archive.infolist()]
        )
        self._keep_digits = keep_digits
        self._inflate = inflate
        self._parse_small = parse_small
        self._resolve = resolve
        self._column_of = column_of
        workbook_part = dict(self._related("").values())["officeDocument"]
        relationships = self._related(workbook_part)
        self.sheets = {
            name: relationships[rel_id][1]
            for name, rel_id in self._parse(_parse_sheet_relationships, workbook_part)
        }
        parts_by_type = dict(relationships.values())
        entry_names = self._archive.namelist()
        strings_part = parts_by_type.get("sharedStrings")
        styles_part = parts_by_type.get("styles")
        self._strings = _PagedStringTable(
            self._shared_strings(strings_part) if strings_part in entry_names else ()
        )
        self._date_styles = (
            self._parse(_parse_date_styles, styles_part)
            if styles_part in entry_names
            else set()
        )

    def verify(self, part: str) -> None:
        """Raise if a sheet is corrupt, without decoding its cells."""
        expat.ParserCreate().ParseFile(self._open(part))

    def rows(self, part: str) -> Iterator[tuple[int, list[tuple]]]:
        """Yield the index and cells of each non-empty row."""
        open_part = self._opener(part)
        pending_ranges, active_ranges, row_idx = (
            sorted(_parse_merged_ranges(open_part()), reverse=True),
            [],
            -1,
        )
        for row, cells in _iter_sheet_rows(open_part()):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            if not 0 <= row_idx < 1 << 30:
                raise ValueError(f"{row_idx + 1} is no row number")
            while pending_ranges and pending_ranges[-1][0] <= row_idx:
                active_ranges.append(pending_ranges.pop())
            masked_columns = ()
            if active_ranges:
                active_ranges = [
                    bounds for bounds in active_ranges if bounds[1] >= row_idx
                ]
                masked_columns = {
                    col_idx
                    for top, _, left, right in active_ranges
                    for col_idx in range(left + (row_idx == top), right + 1)
                }
            if (values := self._values(cells, masked_columns)) is not None:
                yield row_idx, values

    def _opener(self, part: str) -> Callable[[], IO[bytes]]:
        """Return a stream factory for a part. Only large parts are decompressed on every call."""
        size = self._archive.getinfo(part).file_size
        if size > _INFLATE_ONCE_BYTES:
            return partial(self._archive.open, part)
        return partial(io.BytesIO, self._open(part).read(size))

    def _open(self, part: str) -> IO[bytes]:
        data = self._small(part, _inflate)
        return self._archive.open(part) if data is None else io.BytesIO(data)

    def _parse(self, parse: Callable[[IO[bytes]], object], part: str):
        data = self._small(part, self._inflate)
        return (
            parse(self._archive.open(part))
            if data is None
            else self._parse_small(parse, data)
        )

    def _small(self, part: str, inflate: Callable[[bytes, int], tuple]) -> bytes | None:
        """Read a small, valid, deflated part in one call, or return None to defer to ``zipfile``."""
        entry = self._archive.getinfo(part)
        if (
            entry.compress_type != zipfile.ZIP_DEFLATED
            or entry.flag_bits & _ZIP_UNSUPPORTED_FLAGS
        ):
            return None
        offset = entry.header_offset
        size = max(entry.file_size, entry.compress_size)
        if size > _CHUNK_BYTES or offset < 0:
            return None
        with suppress(struct.error, zlib.error):
            magic, name_length, extra_length = struct.unpack_from(
                _ZIP_HEADER, self._content, offset
            )
            name_end = offset + _ZIP_HEADER_BYTES + name_length
            name = self._content[name_end - name_length : name_end]
            start = name_end + extra_length
            end = start + entry.compress_size
            data, checksum, trailing_bytes = inflate(
                self._content[start:end], entry.file_size
            )
            entries_in_range = bisect_left(self._offsets, end) - bisect_left(
                self._offsets, offset
            )
            actual = magic, name, len(data), checksum, entries_in_range, trailing_bytes
            if actual == (b"PK\3\4", part.encode(), entry.file_size, entry.CRC, 1, b""):
                return data
        return None

    def _values(
        self, cells: Iterable[tuple], masked_columns: Container[int]
    ) -> list[tuple] | None:
        """Return a row's typed cells up to its last value, or None if all are empty or masked."""
        values = None
        col_idx = -1
        column_of = self._column_of
        date_styles = self._date_styles
        for letters, style, kind, raw_value, inline_text in cells:
            col_idx = col_idx + 1 if letters is None else column_of(letters)
            if kind is None or kind == "n":
                if not raw_value:
                    continue
                if ("0" if style is None else style) in date_styles:
                    value = "date", None, float(raw_value)
                else:
                    value = (
                        "num",
                        raw_value if self._keep_digits else None,
                        float(raw_value),
                    )
            else:
                if kind == "inlineStr":
                    raw_value = inline_text
                elif kind == "s" and raw_value:
                    raw_value = self._strings[int(raw_value)]
                if not raw_value:
                    continue
                value = _parse_non_numeric_cell(kind, raw_value)
            if col_idx in masked_columns:
                continue
            if values is None:
                values = []
            if col_idx == len(values):
                values.append(value)
            elif col_idx >= 0:
                values += [_EMPTY] * (col_idx + 1 - len(values))
                values[col_idx] = value
        return values

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path."""
        folder, name = posixpath.split(part)
        relationships = self._parse(
            _parse_relationships, posixpath.join(folder, "_rels", f"{name}.rels")
        )
        return {
            rel_id: self._resolve(folder, kind, target)
            for rel_id, kind, target in relationships
        }

    def _shared_strings(self, part: str) -> Iterator[str]:
        stream = self._open(part)
        if parsed := _parse_children_with_regex(
            stream, ".", "sst", _PLAIN_STRING, _parse_shared_string
        ):
            [(_, items)] = parsed
        else:
            items = map(_parse_shared_string, _iter_children(stream, "*"))
        return chain.from_iterable(items)


def _inflate(packed: bytes, size: int) -> tuple[bytes, int, bytes]:
    """Decompress a part of expected length ``size``; return its data, CRC-32 and trailing bytes."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    data = decompressor.decompress(packed, size + 1)
    return data, zlib.crc32(data), decompressor.unused_data


def _parse_shared_string(item: ElementTree.Element, _namespace: str = "") -> tuple[str]:
    return (_joined_text(item, item.tag.removesuffix("si") + "t"),)


def _iter_sheet_rows(stream: IO[bytes]) -> Iterable[tuple]:
    """Iterate over a sheet's row elements, each paired with its parsed cell fields."""
    return _parse_children_with_regex(
        stream, "{*}sheetData/*", "row", _PLAIN_CELL, _parse_cell_fields
    ) or (
        (row, map(_parse_cell_fields, row, repeat(row.tag.removesuffix("row"))))
        for row in _iter_children(stream, "*/{*}sheetData")
    )


def _parse_cell_fields(cell: ElementTree.Element, namespace: str) -> tuple:
    """Return a cell's column letters, style, type, value and inline text (None where missing)."""
    address, kind = cell.get("r"), cell.get("t")
    letters = address.rstrip("0123456789") if address else None
    if kind == "inlineStr":
        return (
            letters,
            None,
            kind,
            None,
            _joined_text(cell.find(namespace + "is"), namespace + "t"),
        )
    return letters, cell.get("s"), kind, cell.findtext(namespace + "v"), None


def _parse_non_numeric_cell(kind: str, raw_value: str) -> tuple:
    """Parse a boolean, ISO date or string value into a ``(kind, text, num)`` cell."""
    if kind == "b":
        return "bool", None, float(raw_value.strip() in ("1", "true"))
    if kind == "d":
        iso_timestamp = (
            raw_value if "-" in raw_value[:5] else f"{_DAY_ZERO.date()}T{raw_value}"
        )
        elapsed = datetime.fromisoformat(iso_timestamp).replace(tzinfo=None) - _DAY_ZERO
        return "date", None, elapsed / timedelta(days=1)
    if "_x" in raw_value:
        raw_value = _ESCAPED_CHARACTER.sub(
            lambda match: chr(int(match[1], 16)), raw_value
        )
    return "text", raw_value, None


def _parse_relationships(stream: IO[bytes]) -> list[tuple[str, str, str]]:
    relationships = ElementTree.parse(stream).getroot()
    return [
        (rel.get("Id"), rel.get("Type"), rel.get("Target")) for rel in relationships
    ]


def _resolve(folder: str, kind: str, target: str) -> tuple[str, str]:
    path = posixpath.normpath(posixpath.join("/", folder, target))
    return posixpath.basename(kind), path.lstrip("/")


def _parse_sheet_relationships(stream: IO[bytes]) -> list[tuple[str, str]]:
    """Return the name and relationship ID of each sheet."""
    return [
        (sheet.get("name"), value)
        for sheet in ElementTree.parse(stream).iterfind("{*}sheets/{*}sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    ]


def _parse_date_styles(stream: IO[bytes]) -> set[str]:
    styles = ElementTree.parse(stream)
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode").lower()
        ).split(";")[0]
        is_date_format[int(custom_format.get("numFmtId"))] = any(
            letter in format_code for letter in "dmyhs"
        )
    format_ids = (
        int(xf.get("numFmtId", 0)) for xf in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_idx)
        for style_idx, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_merged_ranges(stream: IO[bytes]) -> set[tuple[int, int, int, int]]:
    """Return each merged range as ``(top, bottom, left, right)``.

    This needs a separate pass because merged ranges follow the row data in the sheet XML.
    """
    ranges, buffer = set(), ""
    while chunk := stream.read(_CHUNK_BYTES):
        buffer = buffer[-100:] + chunk.decode("latin-1")
        if (tag_pos := buffer.find("mergeCell")) >= 0:
            ranges.update(
                _MERGED_RANGE.findall(buffer, max(buffer.rfind("<", 0, tag_pos), 0))
            )
    return {
        (int(top) - 1, int(bottom) - 1, _column_index(left), _column_index(right))
        for left, top, right, bottom in ranges
    }


def _iter_children(stream: IO[bytes], path: str) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path``, releasing them once consumed."""
    builder = ElementTree.TreeBuilder()
    # Reading from the partially built tree is much faster than handling an event per element.
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := stream.read(_CHUNK_BYTES):
        for parent in document.iterfind(path):
            if len(parent) > 1:
                yield from parent[:-1]
                del parent[:-1]
        parser.feed(chunk)
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _parse_children_with_regex(
    stream: IO[bytes],
    path: str,
    name: str,
    child_pattern: re.Pattern,
    parse_child: Callable,
) -> list[tuple] | None:
    """Return each ``name`` element at ``path`` with its children's fields.

    Matching simple children with a regex is much cheaper than building their elements. The XML
    parser still reads the rest of the document, with a placeholder for each match to identify its
    parent. Returns None if the caller must fall back to streaming.
    """
    if (
        not isinstance(stream, io.BytesIO)
        or len(data := stream.getvalue()) > _MATCH_AT_ONCE_BYTES
    ):
        return None
    with suppress(ElementTree.ParseError, LookupError, ValueError):
        segments = child_pattern.split(data.decode())
        stride = child_pattern.groups + 1
        remaining_xml = _PLACEHOLDER.join(segments[::stride])
        match_count = len(segments) // stride
        # Declarations, character references and namespace prefixes can change a match's meaning.
        has_unsupported_syntax = (
            "<!" in remaining_xml
            or "&#" in remaining_xml
            or f":{name}" in remaining_xml
        )
        if (
            has_unsupported_syntax
            or not match_count
            or remaining_xml.count(_PLACEHOLDER) != match_count
        ):
            return None
        parsed = []
        matches = zip(*[segments[group::stride] for group in range(1, stride)])
        for parent in ElementTree.fromstring(remaining_xml.encode()).iterfind(path):
            if not (namespace := parent.tag.removesuffix(name)).endswith("}"):
                return None
            children = [*islice(matches, (parent.text or "").count(_PLACEHOLDER))]
            for child in parent:
                children.append(parse_child(child, namespace))
                children += islice(matches, (child.tail or "").count(_PLACEHOLDER))
            parsed.append((parent, children))
        if next(matches, None) is None:
            return parsed
    return None


def _joined_text(item: ElementTree.Element | None, text_tag: str) -> str:
    """Return plain text or concatenated rich text runs, excluding phonetic guides."""
    if item is None:
        return ""
    if len(item) == 1 and (child := item[0]).tag == text_tag:
        return child.text or ""
    text = item.findtext(text_tag, "")
    for run in item.findall(text_tag[:-1] + "r"):
        text += run.findtext(text_tag, "")
    return text


def _column_index(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"{letters} is no column")
    index = 0
    for letter in letters.upper():
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
