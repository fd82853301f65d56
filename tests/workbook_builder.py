"""Build small ``.xlsx`` files for tests without using the library's own writer."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame

from tests.support import PRODUCTS
from tillroll.schemas import PRODUCT, TRANSACTION

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_rows_xml(rows: Iterable[Sequence]) -> str:
    """Serialize rows to XML, inlining strings, skipping ``None`` and writing the rest as numbers."""

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">{"".join(build_cell_xml(f"{c}{n}", v) for c, v in zip(ascii_uppercase, row))}</row>'
        for n, row in enumerate(rows, 1)
    )


def _build_relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="link{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{relationships}</Relationships>"


def build_workbook(
    sheets: dict[str, str],
    shared_strings: str = "",
    styles: str = "",
    settings: str = "",
) -> bytes:
    """Build a workbook whose sheet files are numbered in reverse tab order."""
    sheet_paths = [
        f"xl/worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))
    ]
    tabs_xml = "".join(
        f'<sheet name="{name}" r:id="link{n}"/>' for n, name in enumerate(sheets)
    )
    targets = [("worksheet", f"/{path}") for path in sheet_paths]
    targets += [("sharedStrings", "texts.xml"), ("styles", "styles.xml")]
    parts = {
        "[Content_Types].xml": "<Types/>",
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f"{settings}<sheets>{tabs_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(targets),
        "xl/texts.xml": f'<sst xmlns="{SHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SHEET_NS}">{styles}</styleSheet>',
    }
    for path, rows_xml in zip(sheet_paths, sheets.values()):
        parts[path] = (
            f'<worksheet xmlns="{SHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_feed_sheet(
    sales: Iterable[dict], columns: Sequence[str] = tuple(TRANSACTION.names)
) -> str:
    return build_rows_xml(
        [columns, *[[row.get(name) for name in columns] for row in sales]]
    )


def build_run_sheets(
    first_feed=(), second_feed=(), products=PRODUCTS
) -> dict[str, str]:
    """Build the three input sheets for a run, with the second feed's columns in reverse order."""
    return {
        "retail_data2": build_feed_sheet(second_feed, TRANSACTION.names[::-1]),
        "retail_data1": build_feed_sheet(first_feed),
        "product_details": build_rows_xml([PRODUCT.names, *products]),
    }
