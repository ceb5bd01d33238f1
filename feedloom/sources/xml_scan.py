"""Streaming XML scan of raw feed files held as bytes.

Spark's XML source cannot tell a truncated file from a complete one (a file
cut between records reads without error), does not decode per-file declared
encodings such as windows-1251, and cannot report the *first* header element
of a document. So the scan runs the standard library's expat parser on the
executors, one file per call, inside ``mapInArrow``. It is the only place the
engine evaluates Python per element; everything downstream is built-in
Spark expressions.

One pass over a file yields two kinds of rows:

* ``kind = 'line'``: one row per ``<line>`` element at any depth, in
  document order, with its attributes (after XML attribute-value
  normalization), the texts of its ``price`` and ``total_quantity`` children
  and its ``stocks/stock`` entries;
* ``kind = 'file'``: one verdict row per file with ``well_formed``, the
  parser error, the first ``info_update/@date`` and the texts of the first
  ``delete`` and ``Reset`` elements.

Record rows are emitted while parsing, in bounded batches, so a large file
never sits in Python memory as a list of records; callers keep only the
records of files whose verdict is well formed.
"""

from __future__ import annotations

import sys
import xml.parsers.expat as expat
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from feedloom.schemas import STOCKS_ELEMENT

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("price", T.ArrayType(T.StringType())),
        T.StructField("total_quantity", T.ArrayType(T.StringType())),
        T.StructField("stocks", T.ArrayType(STOCKS_ELEMENT)),
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("delete_text", T.StringType()),
        T.StructField("reset_text", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)

_STOCK_ENTRY_ARROW = pa.struct([("stock_id_1c", pa.string()), ("quantity", pa.string())])
ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("kind", pa.string()),
        ("line_no", pa.int64()),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("price", pa.list_(pa.string())),
        ("total_quantity", pa.list_(pa.string())),
        ("stocks", pa.list_(pa.struct([("stock", pa.list_(_STOCK_ENTRY_ARROW))]))),
        ("well_formed", pa.bool_()),
        ("error", pa.string()),
        ("export_date", pa.string()),
        ("delete_text", pa.string()),
        ("reset_text", pa.string()),
        ("records", pa.int64()),
    ]
)

# Element names the scan recognises, exactly as the feeds spell them.
RECORD_TAG = "line"
HEADER_TAG = "info_update"
HEADER_DATE_ATTR = "date"
DELETE_TAG = "delete"
RESET_TAG = "Reset"
PRICE_TAG = "price"
TOTAL_TAG = "total_quantity"
STOCKS_TAG = "stocks"
STOCK_TAG = "stock"
STOCK_ID_ATTR = "stock_id_1c"
QUANTITY_ATTR = "Quantity"

_CHUNK = 1 << 20
_FLUSH_RECORDS = 20_000


class _FileScan:
    """expat callbacks for one document; collects records and header facts."""

    def __init__(self, file_id: int):
        self.file_id = file_id
        self.stack: list[str] = []
        self.records: list[dict] = []
        self.count = 0
        self.current: dict | None = None
        self.line_depth = -1
        # Records around the current one, when records are nested.
        self.outer: list[tuple[dict | None, int, bool]] = []
        self.export_date: str | None = None
        self.seen_header = False
        self.texts: dict[str, str | None] = {DELETE_TAG: None, RESET_TAG: None}
        # (tag, depth, parts) of an element whose leading text is collected
        self.capture: tuple[str, int, list[str]] | None = None
        self.child_text: tuple[str, list[str]] | None = None
        self.stocks_open = False

    def start(self, name: str, attrs: dict) -> None:
        depth = len(self.stack)
        if self.capture is not None and depth == self.capture[1] + 1:
            self._end_capture()
        if self.child_text is not None:
            self._end_child_text()
        self.stack.append(name)
        if name == RECORD_TAG:
            self.count += 1
            self.outer.append((self.current, self.line_depth, self.stocks_open))
            self.stocks_open = False
            self.current = {
                "file_id": self.file_id,
                "kind": "line",
                "line_no": self.count,
                "attrs": list(attrs.items()),
                "price": [],
                "total_quantity": [],
                "stocks": [],
            }
            self.line_depth = depth
            return
        if name == HEADER_TAG and not self.seen_header:
            self.seen_header = True
            self.export_date = attrs.get(HEADER_DATE_ATTR)
        if name in self.texts and self.texts[name] is None and self.capture is None:
            self.capture = (name, depth, [])
        if self.current is not None:
            if depth == self.line_depth + 1 and name in (PRICE_TAG, TOTAL_TAG):
                self.child_text = (name, [])
            elif depth == self.line_depth + 1 and name == STOCKS_TAG:
                self.current["stocks"].append({"stock": []})
                self.stocks_open = True
            elif self.stocks_open and depth == self.line_depth + 2 and name == STOCK_TAG:
                self.current["stocks"][-1]["stock"].append(
                    {"stock_id_1c": attrs.get(STOCK_ID_ATTR), "quantity": attrs.get(QUANTITY_ATTR)}
                )

    def end(self, name: str) -> None:
        depth = len(self.stack) - 1
        self.stack.pop()
        if self.child_text is not None:
            self._end_child_text()
        if self.capture is not None and depth == self.capture[1]:
            self._end_capture()
        if self.current is not None:
            if depth == self.line_depth:
                self.records.append(self.current)
                self.current, self.line_depth, self.stocks_open = self.outer.pop()
            elif depth == self.line_depth + 1 and name == STOCKS_TAG:
                self.stocks_open = False

    def chars(self, data: str) -> None:
        if self.capture is not None and len(self.stack) == self.capture[1] + 1:
            self.capture[2].append(data)
        if self.child_text is not None:
            self.child_text[1].append(data)

    def _end_capture(self) -> None:
        tag, _, parts = self.capture
        self.texts[tag] = "".join(parts)
        self.capture = None

    def _end_child_text(self) -> None:
        tag, parts = self.child_text
        if self.current is not None:
            self.current[tag].append("".join(parts))
        self.child_text = None

    def verdict(self, ok: bool, error: str | None) -> dict:
        return {
            "file_id": self.file_id,
            "kind": "file",
            "well_formed": ok,
            "error": error,
            "export_date": self.export_date if ok else None,
            "delete_text": self.texts[DELETE_TAG] if ok else None,
            "reset_text": self.texts[RESET_TAG] if ok else None,
            "records": self.count if ok else None,
        }


def _scan_one(file_id: int, content: bytes | None) -> Iterator[list[dict]]:
    scan = _FileScan(file_id)
    if not content:
        yield [scan.verdict(False, "empty file")]
        return
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = scan.start
    parser.EndElementHandler = scan.end
    parser.CharacterDataHandler = scan.chars
    error = None
    try:
        view = memoryview(content)
        for off in range(0, len(view), _CHUNK):
            parser.Parse(bytes(view[off : off + _CHUNK]), False)
            if len(scan.records) >= _FLUSH_RECORDS:
                yield scan.records
                scan.records = []
        parser.Parse(b"", True)
    except expat.ExpatError as exc:
        error = f"{type(exc).__name__}: {exc}"
    except (LookupError, UnicodeError, ValueError) as exc:
        error = f"{type(exc).__name__}: {exc}"
    if scan.records and error is None:
        yield scan.records
    yield [scan.verdict(error is None, error)]


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        contents = batch.column("content")
        for i, file_id in enumerate(ids):
            for rows in _scan_one(file_id, contents[i].as_py()):
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


def scan_xml(files: DataFrame) -> DataFrame:
    """Parse ``files`` (``file_id``, ``content`` bytes) into record and verdict rows.

    Records of a file that turns out to be malformed are emitted too; use
    :func:`xml_records` to keep only those of well-formed files.
    """
    # Ship this module's code with the task so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("file_id", "content").mapInArrow(_scan_batches, SCAN_SCHEMA)


def xml_verdicts(scan: DataFrame) -> DataFrame:
    return scan.filter(F.col("kind") == "file").select(
        "file_id", "well_formed", "error", "export_date", "delete_text", "reset_text", "records"
    )


def xml_records(scan: DataFrame) -> DataFrame:
    """Record rows of well-formed files only."""
    good = xml_verdicts(scan).filter("well_formed").select("file_id")
    recs = scan.filter(F.col("kind") == "line").select(
        "file_id", "line_no", "attrs", "price", "total_quantity", "stocks"
    )
    return recs.join(good, "file_id", "left_semi")


def attr(name: str):
    """Attribute value of a scanned record, null when absent."""
    return F.try_element_at(F.col("attrs"), F.lit(name))
