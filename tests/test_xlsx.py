"""Tests for decoding hand-written XLSX sheet XML and for encode/decode round trips."""

import io
import tracemalloc
import zipfile
from collections import Counter
from decimal import Decimal
from random import Random
from xml.dom import minidom

import pyarrow as pa
import pytest

from paytally import Workbooks
from paytally.sources import xlsx_decode
from paytally.sources.sheets import explode_non_empty_cells, find_unreadable_files
from paytally.sources.xlsx_encode import encode_workbooks
from tests.builders import table, build_xlsx_from_xml, build_xlsx_from_rows
from tests.support import to_multiset


def decode(content: bytes, sheets: list[str] | None = None, **options) -> list[dict]:
    files = {"file_id": [1], "sheets": [sheets], "content": [content]}
    batches = xlsx_decode.decode_batches(iter([pa.record_batch(files)]), **options)
    return [row for batch in batches for row in batch.to_pylist()]


def values(content: bytes, **options) -> dict[tuple[int, int], tuple]:
    *rows, status_row = decode(content, **options)
    assert status_row["fault"] is None
    return {
        (row["row_idx"], col_idx): (cell["kind"], cell["text"] or cell["num"])
        for row in rows
        for col_idx, cell in enumerate(row["cells"])
        if cell["kind"] != "empty"
    }


def parse_single_row(cells: str, **parts) -> list[tuple]:
    return [
        *values(
            build_xlsx_from_xml(
                {"s": f"<sheetData><row>{cells}</row></sheetData>"}, **parts
            )
        ).values()
    ]


def test_decodes_all_text_cell_types():
    shared_strings = (
        '<si><t xml:space="preserve"> 101\n</t></si><si><t/></si>'
        "<si><r><t>Sa</t></r><r><rPr><b/></rPr><t>úde</t></r><rPh><t>guide</t></rPh></si>"
    )
    cells = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>'
        '<c t="inlineStr"><is><r><t>a &amp;</t></r><r><t> b</t></r></is></c><c t="inlineStr"/>'
        '<c t="str"><f>A1</f><v>one_x000D_two _x005F_x000D_</v></c><c t="e"><v>#N/A</v></c>'
    )
    texts = [" 101\n", "Saúde", "a & b", "one\rtwo _x000D_", "#N/A"]
    assert parse_single_row(cells, strings=shared_strings) == [
        ("text", text) for text in texts
    ]


def test_decodes_numbers_booleans_formulas_and_iso_dates():
    cells = (
        '<c><v>1.5E-3</v></c><c t="b"><v>1</v></c><c t="b"><v>0</v></c><c><f>1+1</f><v>2</v></c>'
        '<c><f>1+2</f></c><c><f>1+3</f><v/></c><c s="3"/><c t="d"><v>2026-03-01T12:00:00Z</v></c>'
    )
    expected = [
        ("num", 0.0015),
        ("bool", 1),
        ("bool", 0),
        ("num", 2),
        ("date", 46082.5),
    ]
    assert parse_single_row(cells) == expected


@pytest.mark.parametrize(
    "code, kind",
    [
        ("dd/mm/yyyy", "date"),
        ("[$-416]MMM\\-YY;@", "date"),
        ("[h]", "date"),
        ("General", "num"),
        ("0.00E+00", "num"),
        ("#,##0.00;[Red]#,##0.00 &quot;dev.&quot;", "num"),
        ("[$USD] 0.00_d\\s", "num"),
    ],
)
def test_detects_dates_from_custom_number_format(code, kind):
    styles = (
        f'<numFmts><numFmt numFmtId="164" formatCode="{code}"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
        '<cellXfs><xf numFmtId="4"/><xf numFmtId="164"/><xf numFmtId="21"/></cellXfs>'
    )
    cells = '<c><v>7</v></c><c s="1"><v>7</v></c><c s="2"><v>7</v></c>'
    assert parse_single_row(cells, styles=styles) == [
        ("num", 7),
        (kind, 7),
        ("date", 7),
    ]


def test_sparse_rows_and_cells_preserve_indices():
    rows = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row/><row><c><v>3</v></c></row>'
    strict_namespace = "http://purl.oclc.org/ooxml/spreadsheetml/main"
    actual = values(
        build_xlsx_from_xml(
            {"s": f"<sheetData>{rows}</sheetData>"}, main=strict_namespace
        )
    )
    assert actual == {(2, 27): ("num", 1), (2, 28): ("num", 2), (4, 0): ("num", 3)}


def test_merged_range_keeps_only_top_left_value():
    rows = f"<row>{'<c><v>1</v></c>' * 3}</row>" * 3
    sheet = f'<sheetData>{rows}</sheetData><mergeCells><mergeCell ref="B1:C2"/></mergeCells>'
    assert set(values(build_xlsx_from_xml({"s": sheet}))) == {
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    }


def test_decodes_only_requested_sheet_but_lists_all_sheet_names():
    content = build_xlsx_from_rows({"a": [[1]], "b ": [[2]], "b": [[3]], "blank": []})
    row, status_row = decode(content, sheets=["B", "b", "a"])
    assert (row["sheet"], row["cells"][0]["num"]) == ("b", 3)
    assert status_row["sheet_names"] == ["a", "b ", "b", "blank"]


def test_large_sheet_is_fully_decoded_across_batches(monkeypatch):
    monkeypatch.setattr(xlsx_decode, "_CELLS_PER_BATCH", 50)
    actual = values(build_xlsx_from_rows({"s": [[number] for number in range(1, 501)]}))
    assert actual == {(row_idx, 0): ("num", row_idx + 1) for row_idx in range(500)}


def test_large_shared_string_table_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(xlsx_decode, "_OPEN_PAGES", 4)
    texts = [f"{idx} {'é' * 3000}" for idx in range(10_000)]
    indices = [0, 9999, *Random(1).sample(range(10_000), 100)]
    row = "".join(f'<c t="s"><v>{idx}</v></c>' for idx in indices)
    shared_strings = "".join(f"<si><t>{text}</t></si>" for text in texts)
    content = build_xlsx_from_xml(
        {"s": f"<sheetData><row>{row}</row></sheetData>"}, strings=shared_strings
    )
    tracemalloc.start()
    actual = values(content)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [text for _, text in actual.values()] == [texts[idx] for idx in indices]
    assert peak < len(shared_strings) / 5


def test_decodes_all_cells_of_70_mb_row():
    actual = values(build_xlsx_from_rows({"s": [["a" * 32_000] * 2300, [1]]}))
    assert Counter(actual.values()) == {("text", "a" * 32_000): 2300, ("num", 1): 1}


@pytest.mark.parametrize(
    "row", ['<row r="0"/>', f'<row r="{2**40}"/>', '<row><c r="AAAAA1"/></row>']
)
def test_out_of_range_reference_reports_error(row):
    assert decode(build_xlsx_from_xml({"s": f"<sheetData>{row}</sheetData>"}))[-1][
        "fault"
    ]


def test_randomly_corrupted_files_never_raise():
    rng = Random(7)
    valid_content = build_xlsx_from_rows({"s": [["Mat", 1.5, True]] * 5})
    for _ in range(500):
        corrupted = bytearray(valid_content)
        corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        status_row = decode(bytes(corrupted))[-1]
        assert (status_row["fault"] is None) != (status_row["sheet_names"] is None)


def test_corruption_in_any_sheet_makes_file_unreadable():
    corrupted = build_xlsx_from_xml({"good": "<sheetData/>", "bad": "<sheetData>"})
    assert decode(corrupted, sheets=["good"])[-1]["sheet_names"] is None


def test_unreadable_files_are_reported_and_produce_no_cells(spark):
    valid_content = build_xlsx_from_rows({"s": [[None, "101"]]})
    first_row = "<row><c><v>1</v></c></row>"
    # Synthetic test data: every file after the first is deliberately corrupted.
    contents = [
        valid_content,
        b"",
        b"Mat;Nome\n1;A",
        valid_content[:-30],
        build_xlsx_from_xml({"s": f"<sheetData>{first_row}<row>"}),
        build_xlsx_from_xml(
            {"s": f'<sheetData>{first_row}<row><c t="s"><v>9</v></c></row></sheetData>'}
        ),
    ]
    files = [
        {"file_id": idx, "file_name": "f", "content": content}
        for idx, content in enumerate(contents)
    ]
    sheets = Workbooks(table(spark, "workbooks", files)).open_all()
    assert to_multiset(explode_non_empty_cells(sheets.rows)) == {
        (0, "s", 0, 1, "text", "101", None): 1
    }
    errors = {row.file_id: row.fault for row in find_unreadable_files(sheets).collect()}
    assert set(errors) == {1, 2, 3, 4, 5} and all(errors.values())


def test_encode_decode_round_trip(spark):
    texts = [" Zé 👻 <b>&amp;", "a\r\nb\tc\x00\x1f", "_x0041_x0042_", "_x0041\x01"]
    texts += ["=1+1", "007", None]
    amount = Decimal("-1234567890123456789012.000001")
    rows = [("f", line, text, amount) for line, text in enumerate(texts, start=1)]
    schema = "path string, line int, nome string, valor decimal(28,6)"
    reversed_df = spark.createDataFrame(rows[::-1], schema)
    [file] = encode_workbooks(reversed_df, ["nome", "valor"]).collect()

    expected = {(0, 0): ("text", "nome"), (0, 1): ("text", "valor")}
    expected |= {(line, 0): ("text", text) for _, line, text, _ in rows if text}
    expected |= {(line, 1): ("num", str(amount)) for _, line, _, _ in rows}
    actual = values(bytes(file.content), keep_digits=True)
    assert actual == expected and list(actual) == sorted(actual)
    with zipfile.ZipFile(io.BytesIO(file.content)) as archive:
        assert "[Content_Types].xml" in archive.namelist()
        assert all(
            minidom.parseString(archive.read(part)) for part in archive.namelist()
        )


def test_small_parts_skip_zip_streaming_and_identical_parts_are_parsed_once(
    monkeypatch,
):
    format_ids = [4, 14] * 10
    sheet = {"s": "<sheetData><row><c><v>7</v></c></row></sheetData>"}
    contents = [
        build_xlsx_from_xml(
            sheet, styles=f'<cellXfs><xf numFmtId="{fmt_id}"/></cellXfs>'
        )
        for fmt_id in format_ids
    ]
    files = {
        "file_id": range(len(format_ids)),
        "sheets": [["s"]] * len(format_ids),
        "content": contents,
    }
    parse_calls = []
    original_parse = xlsx_decode.ElementTree.parse
    monkeypatch.setattr(
        xlsx_decode.ElementTree,
        "parse",
        lambda src: parse_calls.append(src) or original_parse(src),
    )
    monkeypatch.setattr(zipfile.ZipFile, "open", None)
    [batch] = xlsx_decode.decode_batches(iter([pa.record_batch(files)]))
    assert batch["cells"].flatten().field("kind").to_pylist() == ["num", "date"] * 10
    assert len(parse_calls) == 5


def test_only_complex_cells_and_strings_are_parsed_as_xml_elements(monkeypatch):
    parsed_texts = []
    original_joined_text = xlsx_decode._joined_text
    monkeypatch.setattr(
        xlsx_decode,
        "_joined_text",
        lambda *args: parsed_texts.append(original_joined_text(*args))
        or parsed_texts[-1],
    )
    shared_strings = "<si><t>a</t></si><si><r><t>rich</t></r></si><si><t>é</t></si>"
    cells = (
        '<c r="A1" t="s"><v>2</v></c><c r="B1" t="inlineStr"><is><t>b &amp; c</t></is></c>'
        '<c r="C1" s="3"><f>1+1</f><v>2</v></c><c t="s"><v>1</v></c><c r="E1" s="3"/>'
        '<c r="G1" t="inlineStr"><is><t xml:space="preserve"> d</t></is></c>'
    )
    actual = values(
        build_xlsx_from_xml(
            {"s": f"<sheetData><row>{cells}</row></sheetData>"}, strings=shared_strings
        )
    )
    by_column = {col_idx: value for (_, col_idx), (_, value) in actual.items()}
    assert by_column == {0: "é", 1: "b & c", 2: 2, 3: "rich", 6: " d"}
    assert parsed_texts == ["rich", "b & c"]


# Synthetic test data: XML edge cases and deliberately malformed XML.
@pytest.mark.parametrize(
    "odd",
    [
        '<!-- <c r="B1"><v>9</v></c> -->',
        '<![CDATA[<c r="B1"><v>9</v></c>]]>',
        '<?note <c r="B1"><v>9</v></c> ?>',
        '<?note <c r="B1"><v>9</v></c> ?>&#xFDD0;',
        f"{chr(0xFDD0)}</row><row>",
        '<other><c r="B1"><v>9</v></c></other>',
        '</row><c r="B1"><v>9</v></c><row>',
        '</row><x:row xmlns:x="other"><c r="B2"><v>9</v></c></x:row><row>',
        "<other of='<c r=\"B1\"/>'/>",
        '<c r="B1" t="str"><v>a\r\nb</v></c>',
        '<c r="B1" t="str"><v>a\x01</v></c>',
        '<c r="B1" t="str"><v>]]></v></c>',
        '</row><row><c r="B2"><v>nine</v></c>',
        "<row>",
    ],
)
def test_regex_and_streaming_parsers_return_same_result(monkeypatch, odd):
    row = f'<row><c r="A1"><v>1</v></c>{odd}<c r="C1"><v>3</v></c></row>'
    content = build_xlsx_from_xml({"s": f"<sheetData>{row}</sheetData>"})
    regex_result = decode(content)
    monkeypatch.setattr(xlsx_decode, "_MATCH_AT_ONCE_BYTES", 0)
    assert regex_result == decode(content)
