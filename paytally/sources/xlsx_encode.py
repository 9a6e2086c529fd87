"""Encode rows as xlsx files (ECMA-376). Spark renders the sheet XML; Python only zips it."""

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from paytally.operators.skew import repartition_by_keys

# Excel's row limit per sheet, excluding the header row.
MAX_DATA_ROWS = 1_048_575

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_SHEET_PART = "xl/worksheets/sheet1.xml"
_SHEET_START = (
    f'<worksheet xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"><sheetData>'
)
_SHEET_END = "</sheetData></worksheet>"
_NUMBER_CELL_TAGS = "><v>", "</v></c>"
_TEXT_CELL_TAGS = ' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ILLEGAL_XML_CHARS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]")


def encode_workbooks(
    df: DataFrame, columns: list[str], order_by: Sequence[str] = ("line",)
) -> DataFrame:
    """Return one workbook ``content`` per ``path``, with a header row and the given columns.

    ``df`` must also contain ``path`` and the ``order_by`` columns, with at most ``MAX_DATA_ROWS``
    rows per path. Rows are shuffled once, then numbered and compressed in a single pass.
    """
    cells = [
        (F.col(name), isinstance(df.schema[name].dataType, NumericType))
        for name in columns
    ]
    header = _build_row_xml(F.lit(1), [(F.lit(name), False) for name in columns])
    row_number = F.col("_line")
    xml = F.concat_ws(
        "", F.when(row_number == 1, header), _build_row_xml(row_number + 1, cells)
    )

    def zip_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, sheet_rows in groupby(rows, key=itemgetter(0)):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for name, part in _STATIC_PARTS.items():
                    archive.writestr(name, _XML_DECLARATION + part)
                with io.TextIOWrapper(
                    archive.open(_SHEET_PART, "w"), "utf-8", newline=""
                ) as sheet:
                    sheet.write(_XML_DECLARATION + _SHEET_START)
                    for _, row_xml in sheet_rows:
                        sheet.write(
                            _ILLEGAL_XML_CHARS.sub(
                                lambda match: f"_x{ord(match[0]):04X}_", row_xml
                            )
                        )
                    sheet.write(_SHEET_END)
            yield pa.record_batch({"path": [path], "content": [buffer.getvalue()]})

    return (
        repartition_by_keys(df, "path")
        .withColumn(
            "_line", F.row_number().over(Window.partitionBy("path").orderBy(*order_by))
        )
        .sortWithinPartitions("path", *order_by)
        .select("path", xml.alias("xml"))
        .mapInArrow(zip_workbooks, "path string, content binary")
    )


def _build_row_xml(row_number: Column, cells: list[tuple[Column, bool]]) -> Column:
    """Build a row's XML from ``(value, is_numeric)`` pairs, omitting null cells."""
    row_ref = row_number.cast("string")
    cell_elements = []
    for index, (value, is_numeric) in enumerate(cells):
        open_tag, close_tag = map(
            F.lit, _NUMBER_CELL_TAGS if is_numeric else _TEXT_CELL_TAGS
        )
        content = value.cast("string") if is_numeric else _escape_xml_text(value)
        cell_ref = (
            F.lit(f'<c r="{_index_to_column_letters(index)}'),
            row_ref,
            F.lit('"'),
        )
        cell_elements.append(F.concat(*cell_ref, open_tag, content, close_tag))
    return F.concat_ws(
        "", F.lit('<row r="'), row_ref, F.lit('">'), *cell_elements, F.lit("</row>")
    )


def _escape_xml_text(text: Column) -> Column:
    """Escape text so it is not parsed as XML markup or as an ``_xHHHH_`` character code."""
    text = F.regexp_replace(text.cast("string"), "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for character, entity in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _index_to_column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_index_to_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
