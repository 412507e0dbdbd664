"""Builders for synthetic ecology workbooks used in tests."""

import io
import zipfile

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
HEADERS = (
    ["PTI", None, "Note", "Day"],
    ["Lake", "Biovolume_mm3_per_l", None, "Day"],
    ["Day", "Cyano_biovol_mm3_per_l"],
)


def build_workbook(sheets: list[list[list]], shared_text: bool = True) -> bytes:
    """Build an .xlsx file whose worksheet files are numbered in reverse sheet order."""
    shared_strings = []

    def render_cell(reference, value):
        if value is None:
            return ""
        if isinstance(value, bool):
            return f'<c r="{reference}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{reference}"><v>{value}</v></c>'
        if not shared_text:
            return f'<c r="{reference}" t="inlineStr"><is><t>{value}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{value[:1]}</t></r><r><t>{value[1:]}</t></r></si>"
        )
        return f'<c r="{reference}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{column}{row_number}", value)
            for column, value in zip("ABCDEF", values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="text" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/text.xml"/>'
    for index, rows in enumerate(sheets):
        part_name = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[part_name] = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="s{index}" r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="{part_name}"/>'
    parts["text.xml"] = f"<sst {SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    parts["workbook.xml"] = (
        f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(f"xl/{part_name}", part_xml)
    return buffer.getvalue()


def build_summer_counts_workbook(shared_text: bool = True) -> bytes:
    """Build a workbook of counts for 1 to 3 July 2017 (1 July is Excel serial date 42917)."""
    pti_rows = [
        [2, None, "x", 42917.9],
        [3, None, None, "2017-07-01"],
        [9, None, None, "mean"],
    ]
    biovolume_rows = [
        ["a", "lost", None, 42918],
        ["a", 5, None, "2017-02-30"],
        ["a", 5, None, 1e30],
    ]
    cyano_rows = [[42917, 0.25], [42919, True], [None, 4]]
    sheets = [
        [header, *rows]
        for header, rows in zip(HEADERS, (pti_rows, biovolume_rows, cyano_rows))
    ]
    return build_workbook(sheets, shared_text)
