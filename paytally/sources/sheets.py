"""A common interface for the two spreadsheet sources: pre-parsed cell tables and raw xlsx files.

``files`` lists upload metadata without reading file contents, which keeps routing cheap. ``open``
then loads the rows of the selected files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import repartition_by_keys
from paytally.sources import xlsx_decode
from paytally.sources.tables import FILE_COLUMNS
from paytally.sources.workspace import stage

# Serialize the decoder with its tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx_decode)


@dataclass(frozen=True)
class Sheets:
    """File metadata and sheet rows for a set of opened spreadsheets.

    ``files`` has the selected files' columns, the resolved ``sheet``, ``sheet_names`` (null for an
    invalid workbook) and ``fault`` (the error message). ``rows`` has ``file_id, sheet, row_idx,
    cells``. It may include unrequested rows, so always join it to ``files`` or a DataFrame derived
    from ``files``.
    """

    files: DataFrame
    rows: DataFrame

    def staged(self) -> Sheets:
        """Return a copy with ``files`` materialized for reuse by downstream steps."""
        return Sheets(stage(self.files), self.rows)


@dataclass(frozen=True)
class CellTables:
    """Spreadsheets parsed upstream into upload notifications and a table of sheet rows."""

    uploads: DataFrame
    sheet_rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with duplicate upload notifications removed."""
        return self.uploads.select(*FILE_COLUMNS, "sheet_names").distinct()

    def where(self, condition: Column) -> CellTables:
        """Filter files by a condition on their metadata."""
        return CellTables(self.uploads.where(condition), self.sheet_rows)

    def open(self, selected_files: DataFrame) -> Sheets:
        """Open a subset of ``files`` whose ``sheets`` column lists candidates in priority order."""
        error_message = F.when(F.col("sheet_names").isNull(), "it has no sheets")
        return Sheets(
            _resolve_sheet_name(selected_files.withColumn("fault", error_message)),
            self.sheet_rows,
        )


@dataclass(frozen=True)
class Workbooks:
    """Raw xlsx uploads: one row per file, with its bytes in ``content``."""

    table: DataFrame
    listing: DataFrame | None = None
    """A metadata-only copy of the table, for sources that are slow to list, such as directories."""

    @property
    def files(self) -> DataFrame:
        """One row per file."""
        return (self.table if self.listing is None else self.listing).select(
            FILE_COLUMNS
        )

    def where(self, condition: Column) -> Workbooks:
        """Filter files by a condition on their metadata."""
        return Workbooks(self.table.where(condition), self.files.where(condition))

    def open(self, selected_files: DataFrame) -> Sheets:
        """Open a subset of ``files`` whose ``sheets`` column lists candidates in priority order.

        Shuffling compressed bytes is cheap compared with decoding them. The shuffle join balances
        files across partitions and avoids decoding superseded uploads.
        """
        requests = repartition_by_keys(
            selected_files.select("file_id", "sheets"), "file_id"
        ).hint("shuffle_hash")
        sheets = _build_sheets(
            _decode_workbooks(
                repartition_by_keys(self.table, "file_id").join(requests, "file_id")
            ),
            selected_files,
        )
        return Sheets(_resolve_sheet_name(sheets.files), sheets.rows)

    def open_all(self, keep_digits: bool = False) -> Sheets:
        """Open every sheet of every file, returning rows from readable files only."""
        workbooks = self.table.withColumn("sheets", F.lit(None).cast("array<string>"))
        decoded = _decode_workbooks(
            repartition_by_keys(workbooks, "file_id"), keep_digits
        )
        sheets = _build_sheets(decoded, self.files)
        # Few files fail after emitting rows, so the anti join can broadcast them and avoid a shuffle.
        partial_file_ids = stage(
            decoded.dropna(subset=["sheet", "fault"]).select("file_id")
        )
        return Sheets(
            sheets.files, sheets.rows.join(partial_file_ids, "file_id", "anti")
        )


SheetSource = CellTables | Workbooks


def _resolve_sheet_name(files: DataFrame) -> DataFrame:
    """Set ``sheet`` to the first of ``sheets`` in the file, falling back to the first candidate."""
    available_sheets = F.filter(
        "sheets", lambda sheet: F.array_contains("sheet_names", sheet)
    )
    resolved_sheet = F.coalesce(F.get(available_sheets, 0), F.get("sheets", 0))
    return files.withColumn("sheet", resolved_sheet).drop("sheets")


def _decode_workbooks(workbooks: DataFrame, keep_digits: bool = False) -> DataFrame:
    decode = partial(xlsx_decode.decode_batches, keep_digits=keep_digits)
    contents = workbooks.select("file_id", "sheets", "content")
    return stage(contents.mapInArrow(decode, xlsx_decode.DECODED_SCHEMA))


def _build_sheets(decoded: DataFrame, files: DataFrame) -> Sheets:
    is_status_row = F.col("row_idx").isNull()
    file_statuses = decoded.where(is_status_row).select(
        "file_id", "sheet_names", "fault"
    )
    rows = decoded.where(~is_status_row).select("file_id", "sheet", "row_idx", "cells")
    return Sheets(files.join(file_statuses, "file_id"), rows)


def find_unreadable_files(sheets: Sheets) -> DataFrame:
    """Return the files that are not valid workbooks, with their error messages."""
    return sheets.files.where(F.col("sheet_names").isNull()).select(
        *FILE_COLUMNS, "fault"
    )


def explode_non_empty_cells(rows: DataFrame) -> DataFrame:
    """Explode decoded sheet rows into one row per non-empty cell."""
    cells = rows.select("*", F.posexplode("cells").alias("col_idx", "cell"))
    return cells.where(F.col("cell.kind") != "empty").select(
        "file_id", "sheet", "row_idx", "col_idx", "cell.*"
    )
