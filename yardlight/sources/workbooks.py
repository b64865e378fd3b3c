"""Read the cells of ``.xlsx`` files in the layout of the ``workbook_cells`` table.

Spark cannot read zip archives, so each task extracts its files in Python. Formulas are read as their cached
results, dates as their serial numbers, and a merged range has its value in its first cell.
"""

import posixpath
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, lit, substring_index, when

from yardlight.functions.text import column_number

WORKBOOK_SUFFIX = ".xlsx"
SHARED_STRINGS_PATH = "xl/sharedStrings.xml"
RAW_CELL_SCHEMA = "workbook_id string, sheet_name string, row_no bigint, col_no bigint, kind string, stored string"
CELLS_PER_BATCH = 50_000

# XLSX cell type codes, plus a custom code for the marker row emitted for each sheet.
NUMBER = "n"
BOOLEAN = "b"
SHARED_TEXT = "s"
INLINE_TEXT = "inlineStr"
SHEET_MARKER = "sheet"


def _extract_plain_text(rich_text: Element) -> str:
    return "".join(
        run.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for run in rich_text.iterfind(path)
    )


def _iter_sheet_parts(archive: ZipFile) -> Iterator[tuple[str, str]]:
    """Yield each sheet's name and its path within the archive."""
    targets = {
        rel.get("Id"): rel.get("Target")
        for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    }
    for sheet in fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        yield sheet.get("name"), posixpath.join("/xl", targets[rel_id]).lstrip("/")


def _iter_row_cells(
    row: Element, shared_strings: list[str]
) -> Iterator[tuple[int, str, str]]:
    col_no = 0
    for cell in row.iterfind("{*}c"):
        col_no = column_number(cell.get("r")) if "r" in cell.attrib else col_no + 1
        cell_type, raw_value = cell.get("t", NUMBER), cell.findtext("{*}v")
        if cell_type == INLINE_TEXT:
            yield from (
                (col_no, cell_type, _extract_plain_text(rich_text))
                for rich_text in cell.iterfind("{*}is")
            )
        elif raw_value:
            yield col_no, cell_type, (
                shared_strings[int(raw_value)]
                if cell_type == SHARED_TEXT
                else raw_value
            )


def _iter_workbook_cells(workbook: str, content: bytes) -> Iterator[tuple]:
    try:
        archive = ZipFile(BytesIO(content))
        strings_xml = (
            fromstring(archive.read(SHARED_STRINGS_PATH))
            if SHARED_STRINGS_PATH in archive.namelist()
            else ()
        )
        shared_strings = [_extract_plain_text(rich_text) for rich_text in strings_xml]
        for sheet_name, sheet_path in _iter_sheet_parts(archive):
            yield workbook, sheet_name, 0, 0, SHEET_MARKER, ""
            row_no = 0
            for _, row in iterparse(archive.open(sheet_path)):
                if row.tag.endswith("}row"):
                    row_no = int(row.get("r", row_no + 1))
                    yield from (
                        (workbook, sheet_name, row_no, *cell)
                        for cell in _iter_row_cells(row, shared_strings)
                    )
                    row.clear()
    except (BadZipFile, LookupError, ParseError, ValueError) as error:
        raise ValueError(f"{workbook} is no readable workbook: {error}") from error


def _parse_workbook_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    col_names = [field.split()[0] for field in RAW_CELL_SCHEMA.split(",")]
    cells = (
        cell
        for batch in batches
        for file in batch.to_pylist()
        for cell in _iter_workbook_cells(**file)
    )
    while chunk := list(islice(cells, CELLS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk, strict=True)], names=col_names
        )


def read_workbooks(spark: SparkSession, path: str, edition: str) -> DataFrame:
    """Read an edition's cells from a single workbook, or from a folder of workbooks identified by file name.

    Each sheet also produces an empty marker cell in row 0, so that empty sheets appear in the output.
    """
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{WORKBOOK_SUFFIX}")
    workbook = (
        lit("workbook")
        if path.endswith(WORKBOOK_SUFFIX)
        else substring_index("path", "/", -1)
    )
    cell_type, value = col("kind"), col("stored")
    text = when(cell_type == BOOLEAN, initcap((value == "1").cast("string"))).when(
        cell_type != SHEET_MARKER, value
    )
    return (
        files_df.select(workbook.alias("workbook"), "content")
        .mapInArrow(_parse_workbook_batches, RAW_CELL_SCHEMA)
        .select(
            "workbook_id",
            lit(edition).alias("edition"),
            "sheet_name",
            "row_no",
            "col_no",
            text.alias("cell_text"),
            when(cell_type.isin(NUMBER, BOOLEAN), value.try_cast("double")).alias(
                "cell_number"
            ),
        )
    )
