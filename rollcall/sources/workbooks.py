"""Excel workbooks as a Spark sink and source: one file per group of rows.

Tasks write complete workbooks to a folder of their run, and the commit puts
them in place.  A run that fails removes only what it wrote, so the workbooks
of the last good run stay as they were.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

FORMAT = "rollcall_workbooks"
#: Day 0 of the date numbers in a sheet.
DAY_ZERO = dt.date(1899, 12, 30)
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
SHEET = "xl/worksheets/sheet1.xml"
#: Everything of a workbook but its sheet; cell style 1 shows a number as a date.
FRAME = {
    "[Content_Types].xml": f"""<Types xmlns="{PACKAGE}/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/{SHEET}" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>
</Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{PACKAGE}/relationships">
<Relationship Id="rId1" Type="{OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}">
<sheets><sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{PACKAGE}/relationships">
<Relationship Id="rId1" Type="{OFFICE}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{OFFICE}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{MAIN}"><fonts count="1"><font/></fonts>
<fills count="1"><fill/></fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="2"><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}
# Characters XML cannot hold, and texts that already look like their escaped form.
UNSAFE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def column_name(index: int) -> str:
    """A, B, ..., Z, AA, ... for 0, 1, ..."""
    name = ""
    while index >= 0:
        name, index = chr(65 + index % 26) + name, index // 26 - 1
    return name


def cell(place: str, value) -> str:
    """One cell; text is stored as text, so a leading equals sign starts no formula."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{place}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, dt.date):
        return f'<c r="{place}" s="1"><v>{(value - DAY_ZERO).days}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{place}"><v>{value!r}</v></c>'
    text = escape(UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", value))
    return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_workbook(file, header: list[str], rows: Iterator) -> None:
    """Write a workbook row by row; ``file`` is open for binary writing."""
    letters = [column_name(i) for i in range(len(header))]
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in FRAME.items():
            book.writestr(name, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n{text}')
        with book.open(SHEET, "w", force_zip64=True) as sheet:
            sheet.write(f'<worksheet xmlns="{MAIN}"><sheetData>'.encode())
            for number, row in enumerate(chain([header], rows), 1):
                cells = "".join(cell(f"{letter}{number}", v) for letter, v in zip(letters, row, strict=True))
                sheet.write(f'<row r="{number}">{cells}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")


def read_workbook(data: bytes, schema: T.StructType) -> Iterator[tuple]:
    """Rows of a workbook written here, in the types of ``schema``."""
    place = {column_name(i): i for i in range(len(schema))}
    with zipfile.ZipFile(io.BytesIO(data)) as book, book.open(SHEET) as sheet:
        first = True
        for _, row in ElementTree.iterparse(sheet):
            if row.tag != f"{{{MAIN}}}row":
                continue
            values = [None] * len(schema)
            for c in row:
                at = place[c.get("r").rstrip("0123456789")]
                if c.get("t") == "inlineStr":
                    values[at] = ESCAPED.sub(lambda m: chr(int(m[1], 16)), c.find(f".//{{{MAIN}}}t").text or "")
                elif isinstance(schema[at].dataType, T.DateType):
                    values[at] = DAY_ZERO + dt.timedelta(days=int(c[0].text))
                elif isinstance(schema[at].dataType, (T.FloatType, T.DoubleType)):
                    values[at] = float(c[0].text)
                else:
                    values[at] = bool(int(c[0].text)) if c.get("t") == "b" else int(c[0].text)
            row.clear()
            if not first:
                yield tuple(values)
            first = False


@dataclass
class Written(WriterCommitMessage):
    """Workbooks of one task: where each lies and where it belongs."""

    files: list[tuple[str, str]]


class WorkbookWriter(DataSourceWriter):
    """Writes one workbook per run of rows with the same month and group; see :func:`write_workbooks`."""

    def __init__(self, path: str, header: list[str], month: str, group: str):
        self.path = re.sub("^file:/+", "/", path).rstrip("/")
        self.header, self.month, self.group = header, month, group
        self.run = f"_run-{uuid.uuid4().hex}"

    def _open(self) -> tuple[fs.FileSystem, str, str]:
        """The file system of the target, the target in it, and the folder of this run."""
        store, target = fs.FileSystem.from_uri(self.path)
        return store, target, f"{target}/{self.run}"

    def write(self, rows: Iterator[Row]) -> Written:
        store, _, staging = self._open()
        store.create_dir(staging)
        files = []
        for (month, group), members in groupby(rows, key=lambda r: (r[self.month], r[self.group])):
            made = f"{staging}/{uuid.uuid4().hex}.xlsx"
            with store.open_output_stream(made) as out:
                write_workbook(out, self.header, members)
            files.append((made, f"{month:%Y-%m}/{self.group}-{group}.xlsx"))
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, target, _ = self._open()
        files = [f for m in messages if m for f in m.files]
        final = {f"{target}/{name}" for _, name in files}
        for folder in {name.rsplit("/", 1)[0] for name in final}:
            store.create_dir(folder)
            # A group without rows any more keeps its file, with nobody in it.
            for old in store.get_file_info(fs.FileSelector(folder)):
                if old.path.endswith(".xlsx") and old.path not in final:
                    with store.open_output_stream(old.path) as out:
                        write_workbook(out, self.header, iter(()))
        for made, name in files:
            store.move(made, f"{target}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the folder of this run with what is left in it."""
        store, _, staging = self._open()
        if store.get_file_info(staging).type == fs.FileType.Directory:
            store.delete_dir(staging)


class WorkbookSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: T.StructType, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options["path"], schema.fieldNames(), self.options["month"], self.options["group"])


def write_workbooks(report: DataFrame, path: str, month: str, group: str, order: str) -> None:
    """One workbook per ``month`` (a date) and ``group``: ``<path>/2026-03/<group>-5.xlsx``.

    All workbooks of the months in ``report`` are replaced; other months stay.
    """
    report.sparkSession.dataSource.register(WorkbookSink)
    (report.repartition(month, group).sortWithinPartitions(month, group, order)
     .write.format(FORMAT).mode("overwrite").option("month", month).option("group", group).save(path))


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, months: list[dt.date]) -> DataFrame:
    """Rows of all workbooks of ``months`` below ``path``."""
    folders = [f"{path}/{m:%Y-%m}" for m in months]
    if not folders:
        return spark.createDataFrame([], schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [dict(zip(schema.names, r, strict=True)) for r in read_workbook(content.as_py(), schema)]
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folders)
    return files.select("content").mapInArrow(parse, schema)
