"""Tests for reading workbooks. The corrupt files used here are synthetic."""

import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tests.workbook_builder import build_workbook
from tillroll.queries import checks, ingestion
from tillroll.schemas import FEED_TABLES, REQUIRED_COLUMNS

STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;\\h"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)
SHARED_STRINGS = (
    "<si><r><rPr><b/></rPr><t>bold </t></r><r><t>plain</t></r><rPh><t>hint</t></rPh></si>"
    "<si><t/></si>"
)


def naive_read_workbook(content: bytes) -> dict[str, dict[tuple[int, int], str]]:
    """Read a workbook with a deliberately naive reference parser for the sample file layout only."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )

    def join_text_runs(xml: str) -> str:
        return html.unescape("".join(re.findall("<t(?: [^>]*)?>([^<]*)", xml)))

    shared_strings = [
        join_text_runs(item) for item in parts["xl/sharedStrings.xml"].split("<si>")[1:]
    ]
    workbook_xml = parts["xl/workbook.xml"]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes: str, body: str) -> str:
        value = "".join(re.findall("<v>([^<]*)", body))
        if not value or 't="e"' in attributes:
            return join_text_runs(body)
        if 't="s"' in attributes:
            return shared_strings[int(value)]
        if 't="b"' in attributes:
            return str(value == "1").upper()
        if re.search('s="[12]"', attributes):
            return str(epoch + timedelta(days=float(value), seconds=0.5))[:19]
        return np.format_float_positional(float(value), trim="-")

    rel_targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    cell_pattern = re.compile(r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', re.DOTALL)
    return {
        html.unescape(name): {
            (int(row), ord(column) - 64): parse_cell(attributes, body)
            for column, row, attributes, body in cell_pattern.findall(
                parts[f"xl/{rel_targets[rel_id]}"]
            )
            if parse_cell(attributes, body)
        }
        for name, rel_id in re.findall(
            '<sheet name="(.*?)".*?r:id="(.*?)"', workbook_xml
        )
    }


@pytest.fixture(scope="module")
def sample_sheets(sample_dir) -> dict[tuple[int, str], dict[tuple[int, int], str]]:
    return {
        (upload["workbook_id"], name): cells
        for upload in pq.read_table(
            Path(sample_dir, "retail_workbooks.parquet")
        ).to_pylist()
        if zipfile.is_zipfile(io.BytesIO(upload["content"]))
        for name, cells in naive_read_workbook(upload["content"]).items()
    }


def test_workbook_cells_match_reference_parser(spark, sample_dir, sample_sheets):
    expected = [
        (*sheet_key, row, column, cells.get((1, column)), text)
        for sheet_key, cells in sample_sheets.items()
        for (row, column), text in cells.items()
        if row > 1
    ]
    assert_same_rows(
        ingestion.read_workbook_cells(spark, sample_dir).collect(), expected
    )


def test_workbook_transactions_match_reference_parser(spark, sample_dir, sample_sheets):
    expected = defaultdict(dict)
    for (workbook_id, name), cells in sample_sheets.items():
        for (row, column), text in cells.items():
            if row > 1 and name in FEED_TABLES:
                expected[workbook_id, int(name[-1]), row].setdefault(
                    cells.get((1, column)), text
                )
    actual = ingestion.read_workbook_transactions(spark, sample_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        for name, value in list(row.asDict().items())[3:]:
            text = expected[row[:3]].get(name)
            if value is None:
                assert text is None or not re.fullmatch(r" *-?\d+ *", text)
            else:
                assert value == type(value)(text)


def test_workbook_checks_and_profiles_match_reference_parser(
    spark, sample_dir, sample_sheets
):
    expected_profiles, expected_checks = [], []
    for sheet_key, cells in sample_sheets.items():
        columns = {column for _, column in cells}
        row_numbers = {row for row, _ in cells if row > 1}
        rows = [
            tuple(cells.get((row, column)) for column in columns) for row in row_numbers
        ]
        null_count = sum(row.count(None) for row in rows)
        expected_profiles.append(
            (
                *sheet_key,
                len(rows),
                len(columns),
                null_count,
                len(rows) - len(set(rows)),
            )
        )
        header = {cells.get((1, column)) for column in columns}
        expected_checks += [
            (*sheet_key, name, name in header)
            for name in REQUIRED_COLUMNS.get(sheet_key[1], ())
        ]
    assert_same_rows(
        checks.profile_workbook_sheets(spark, sample_dir).collect(), expected_profiles
    )
    assert_same_rows(
        checks.check_required_columns(spark, sample_dir).collect(), expected_checks
    )

    readable_ids = {workbook_id for workbook_id, _ in sample_sheets}
    for row in checks.check_required_sheets(spark, sample_dir).collect():
        assert row[2:] == (row.workbook_id in readable_ids, row[:2] in sample_sheets)
