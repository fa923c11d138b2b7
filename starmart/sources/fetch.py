"""Fetching daily sales arrays from the sales service as a Spark data source.

The service answers one request per date with a JSON array of that date's
sale records. ``SalesServiceSource`` is a Python data source: the dates of
the range are spread over input partitions, so executors fetch them in
parallel (``partitions`` bounds the concurrency the service sees), each
request with a timeout and a check that the answer is an array. An answer is
read and handed on in pieces of whole records, so a worker never holds a day. The
pieces are parsed JVM-side with ``from_json`` and the declared schema.
"""

from __future__ import annotations

import codecs
import datetime as dt
import json
import re
import urllib.request
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starmart.schemas import SALE_COLUMNS, SALE_SCHEMA


class DatesPartition(InputPartition):
    def __init__(self, dates: list[str]):
        super().__init__(dates)
        self.dates = dates


def request_url(template: str, day: dt.date) -> str:
    """Fill a URL template: {date} is yyyyMMdd, {iso} yyyy-MM-dd, {year}, {month}, {day} padded."""
    return template.format(
        date=day.strftime("%Y%m%d"), iso=day.isoformat(), year=f"{day.year:04d}", month=f"{day.month:02d}", day=f"{day.day:02d}"
    )


PIECE_BYTES = 1024**2
_SPACE = re.compile(r"[ \t\n\r]*")
_ELEMENT_END = re.compile(r"[ \t\n\r]*[],]")


def fetch_text(url: str, timeout: float) -> Iterator[str]:
    """GET a URL, its text in parts; HTTP errors and timeouts raise, so a failed day never looks empty."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None)
        if status is not None and status >= 400:
            raise OSError(f"{url} answered {status}")
        decoder = codecs.getincrementaldecoder("utf-8")()
        while part := resp.read(PIECE_BYTES):
            yield decoder.decode(part)
        yield decoder.decode(b"", final=True)


def split_array(parts: Iterable[str]) -> Iterator[str]:
    """A JSON array that comes in parts of text, as one or more arrays of whole elements.

    Anything but one complete array raises ``ValueError``.
    """
    decode = json.JSONDecoder().raw_decode
    text, expected, given = "", "array", False
    for part in parts:
        text, at, elements = text + part, 0, []
        while (at := _SPACE.match(text, at).end()) < len(text):
            if expected == "array" and text[at] == "[":
                at, expected = at + 1, "element or end"
            elif expected in ("element or end", "comma or end") and text[at] == "]":
                at, expected = at + 1, "nothing"
            elif expected == "comma or end" and text[at] == ",":
                at, expected = at + 1, "element"
            elif expected in ("element", "element or end"):
                try:
                    end = decode(text, at)[1]
                except ValueError:
                    break  # its rest may come with the next part
                if not _ELEMENT_END.match(text, end):
                    break  # a number may go on
                elements.append(text[at:end])
                at, expected = end, "comma or end"
            else:
                raise ValueError(f"expected {expected}, found {text[at]!r}")
        text = text[at:]
        if elements:
            given = True
            yield f"[{','.join(elements)}]"
    if expected != "nothing":
        raise ValueError(f"expected {expected}, found the end")
    if not given:
        yield "[]"


class SalesServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.timeout = float(options.get("timeout", "10"))
        self.parts = max(1, int(options.get("partitions", "8")))

    def partitions(self):
        days = [(self.start + dt.timedelta(days=i)).isoformat() for i in range((self.end - self.start).days + 1)]
        n = min(self.parts, max(1, len(days)))
        return [DatesPartition(days[i::n]) for i in range(n)]

    def read(self, partition):
        for iso in partition.dates:
            day = dt.date.fromisoformat(iso)
            url = request_url(self.url, day)
            key = pa.array([int(day.strftime("%Y%m%d"))], pa.int32())
            # An error page or a cut-off answer must not pass for a day without sales.
            try:
                for piece in split_array(fetch_text(url, self.timeout)):
                    yield pa.record_batch([key, pa.array([piece])], ["date_key", "payload"])
            except ValueError as e:
                raise ValueError(f"{url} did not answer with a JSON array: {e}") from e


class SalesServiceSource(DataSource):
    """``spark.read.format("sales_service")`` with options url, start, end, timeout, partitions."""

    @classmethod
    def name(cls):
        return "sales_service"

    def schema(self):
        return "date_key int, payload string"

    def reader(self, schema):
        return SalesServiceReader(self.options)


def fetch_sales(spark: SparkSession, url: str, start: dt.date | str, end: dt.date | str, partitions: int = 8, timeout: float = 10.0) -> DataFrame:
    """One row per sale record served for the dates from ``start`` to ``end``.

    Returns date_key (the date requested) and the twelve sale fields.
    """
    spark.dataSource.register(SalesServiceSource)
    raw = (
        spark.read.format("sales_service")
        .option("url", url)
        .option("start", str(start))
        .option("end", str(end))
        .option("partitions", str(partitions))
        .option("timeout", str(timeout))
        .load()
    )
    parsed = raw.select("date_key", F.explode(F.from_json("payload", T.ArrayType(SALE_SCHEMA))).alias("r"))
    return parsed.select("date_key", *[F.col(f"r.{c}").alias(c) for c in SALE_COLUMNS])
