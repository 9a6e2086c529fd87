"""Builders for small test tables and xlsx files. All people, employers and amounts are synthetic."""

import io
import zipfile
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally import BUILT_IN, CellTables, Workbooks
from paytally.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2026, 3, 1, tzinfo=UTC)
SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_DEFAULTS = {
    "empresa_id": 1,
    "ciclo": "2026-03",
    "fornecedor": "Unimed",
    "is_delete": False,
}
COLUMN_DEFAULTS |= dict.fromkeys(
    ("sent_at", "posted_at", "changed_at", "arrived_at"), BASE_TIMESTAMP
)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table. Omitted columns get defaults if required and are null otherwise."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    decimal_columns = {
        column.name for column in schema if pa.types.is_decimal(column.type)
    }

    def build_row(line_id: int, row: dict) -> dict:
        decimal_values = {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        return {**COLUMN_DEFAULTS, "line_id": line_id, **row, **decimal_values}

    return pa.Table.from_pylist(
        [build_row(*indexed_row) for indexed_row in enumerate(rows)], schema
    )


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Suppliers default to the built-ins, other tables to empty."""
    specs = [
        {**asdict(supplier), "fornecedor": supplier.name, "priority": 10 * index}
        for index, supplier in enumerate(BUILT_IN)
    ]
    tables = {"supplier_specs": specs[::-1], **tables}
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@dataclass
class Upload:
    """An uploaded file. ``sheets`` maps names to rows of Python values, or is ``None`` for a non-workbook."""

    file_name: str
    sheets: dict[str, list[list]] | None
    listing: dict = field(default_factory=dict)


def cell(value) -> dict | None:
    if value is None or isinstance(value, dict):
        return value
    if isinstance(value, str):
        return {"kind": "text", "text": value}
    if isinstance(value, date):
        return {"kind": "date", "num": float((value - date(1899, 12, 30)).days)}
    return {"kind": "bool" if isinstance(value, bool) else "num", "num": float(value)}


def build_file_metadata(files: list[Upload]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": file.file_name,
            "arrived_at": timestamp_at(file_id),
            **file.listing,
        }
        for file_id, file in enumerate(files, start=1)
    ]


def build_sheet_tables(files: list[Upload]) -> dict[str, list[dict]]:
    uploads, sheet_rows = [], []
    for metadata, file in zip(build_file_metadata(files), files):
        uploads.append(
            {**metadata, "sheet_names": None if file.sheets is None else [*file.sheets]}
        )
        sheet_rows += [
            {**metadata, "sheet": sheet, "row_idx": index, "cells": [*map(cell, row)]}
            for sheet, rows in (file.sheets or {}).items()
            for index, row in enumerate(rows)
            if row
        ]
    return {"uploads": uploads, "sheet_rows": sheet_rows}


def build_workbook_rows(files: list[Upload]) -> list[dict]:
    return [
        {
            **metadata,
            "content": (
                b"no workbook"
                if file.sheets is None
                else build_xlsx_from_rows(file.sheets)
            ),
        }
        for metadata, file in zip(build_file_metadata(files), files)
    ]


def as_cell_tables(spark, files: list[Upload]) -> CellTables:
    return CellTables(
        *(table(spark, name, rows) for name, rows in build_sheet_tables(files).items())
    )


def as_workbooks(spark, files: list[Upload]) -> Workbooks:
    return Workbooks(table(spark, "workbooks", build_workbook_rows(files)))


def build_xlsx_from_rows(sheets: dict[str, list[list]]) -> bytes:
    def build_cell_xml(value) -> str:
        match cell(value):
            case {"kind": "text", "text": text}:
                return f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            case {"kind": "bool", "num": number}:
                return f'<c t="b"><v>{number:.0f}</v></c>'
            case {"kind": kind, "num": number}:
                return f'<c s="{int(kind == "date")}"><v>{number!r}</v></c>'
        return "<c/>"

    def build_sheet_xml(rows: list[list]) -> str:
        body = "".join(
            f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows
        )
        return f"<sheetData>{body}</sheetData>"

    styles = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    return build_xlsx_from_xml(
        {name: build_sheet_xml(rows) for name, rows in sheets.items()}, styles=styles
    )


def build_xlsx_from_xml(
    sheets: dict[str, str],
    strings: str = "",
    styles: str = "",
    main: str = SPREADSHEETML_NS,
) -> bytes:
    """Build a workbook from the inner XML of its sheets, shared strings and styles."""

    def build_relationships_xml(targets: dict[str, str]) -> str:
        body = "".join(
            f'<Relationship Id="{Path(part).stem}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
            for part, rel_type in targets.items()
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{body}</Relationships>'

    parts = {
        f"s{index}.xml": ("worksheet", "worksheet", xml)
        for index, xml in enumerate(sheets.values())
    }
    parts |= {"texts.xml": ("sharedStrings", "sst", strings)} if strings else {}
    parts |= {"looks.xml": ("styles", "styleSheet", styles)} if styles else {}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="s{index}"/>'
        for index, name in enumerate(sheets)
    )
    workbook_xml = f'<workbook xmlns="{main}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:

        def write_part(name: str, text: str) -> None:
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)

        write_part(
            "_rels/.rels", build_relationships_xml({"/xl/book.xml": "officeDocument"})
        )
        write_part("xl/book.xml", workbook_xml)
        write_part(
            "xl/_rels/book.xml.rels",
            build_relationships_xml(
                {part: rel_type for part, (rel_type, _, _) in parts.items()}
            ),
        )
        for part, (_, root_tag, xml) in parts.items():
            write_part(f"xl/{part}", f'<{root_tag} xmlns="{main}">{xml}</{root_tag}>')
    return buffer.getvalue()
