"""Web archives: WARC files with revisit records, and a globally ordered capture index."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load, scratch_dir

from quarry.llm.components import stored

#: Payloads from this size on are stored once; equal ones refer to that record.
REVISIT_BYTES = 1000
FILE_BYTES = 32 << 20
RANGE_ENTRIES = 5_000
MAX_RANGES = 20_000
_ID = "<urn:page:"
INDEX = pa.schema([("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64())])


def url_key(url: str | None) -> str:
    """Sort key of a URL: host names from the top domain down, then port, path and query in
    lower case. What can't be parsed is its own key."""
    try:
        parts = urlsplit(url or "")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def write_archives(pages: DataFrame, folder: str, captured: F.Column, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> int:
    """Write one WARC record for each row of ``pages`` below ``folder``; returns the number.

    ``captured`` is the time of capture. The payload is the html in UTF-8; null counts as empty.
    Of equal payloads of at least ``REVISIT_BYTES``, the one with the largest id is stored in a
    response record and the others in revisit records that name it. Rows without an id are left
    out; of rows that repeat an id, one is written. Line breaks in a URL become blanks.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]", " ").alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    rows = rows.where("id is not null").withColumn("n", F.octet_length("html")).withColumn("digest", F.sha1("html"))
    # of rows with the same id, the one with the smallest digest counts
    facts = stored(rows.groupBy("id").agg(F.min(F.struct("digest", "n")).alias("f"), F.count("*").alias("rows")).select("id", "f.*", "rows"), "payloads")
    latest = facts.where(F.col("n") >= REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("copies")).where("copies > 1")
    revisits = facts.where(F.col("n") >= REVISIT_BYTES).join(latest, "digest").where("id != latest").select("id", "latest")
    size = facts.agg(F.count("*").alias("n"), F.coalesce(F.avg("n"), F.lit(0)).alias("mean"), F.coalesce(F.max("rows"), F.lit(0)).alias("rows")).first()
    if size.rows > 1:
        rows = rows.join(facts.select("id", "digest"), ["id", "digest"], "left_semi").dropDuplicates(["id"])
    rows = rows.join(stored(revisits, "revisits"), "id", "left")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = lambda number: F.concat(F.lit(_ID), number.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("n").cast("string")), F.lit("\r\n"))
    again = F.col("latest").isNotNull()
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.col("id"))),
        line("WARC-Date", F.coalesce("date", F.lit("1970-01-01T00:00:00Z"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(line("WARC-Refers-To", record(F.col("latest"))), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
    )
    written = rows.select(F.concat(head, line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block).alias("value"))
    # a record ends with two line breaks, which the text writer sets as its line separator
    written.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size.mean + 600)))).text(folder)
    return size.n


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of an uncompressed WARC file."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in archive[at:end].decode("utf-8").split("\r\n")[1:])
        start = end + 4
        stop = start + int(headers["Content-Length"])
        yield at, headers, archive[start:stop]
        at = stop + 4


def _entries(name: str, archive: bytes) -> Iterator[tuple]:
    number = lambda uri: int(uri.removeprefix(_ID).rstrip(">"))
    for offset, headers, block in records(archive):
        head, _, payload = block.partition(b"\r\n\r\n")
        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(head.rpartition(b": ")[2])
        kind = headers["WARC-Type"]
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"{name}: the record at {offset} doesn't match its digest")
        refers = number(headers["WARC-Refers-To"]) if kind == "revisit" else None
        url = headers["WARC-Target-URI"]
        yield url_key(url), headers["WARC-Date"], number(headers["WARC-Record-ID"]), url, size, digest, kind, refers, name, offset


class LoserTree:
    """Merge of k sorted runs. Inner nodes keep the loser of each match, so the next entry costs
    one match on every level from its run's leaf to the top."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for i in range(len(runs)):
            self._play(i, building=True)

    def _before(self, i: int, j: int) -> bool:
        a, b = self.heads[i], self.heads[j]
        return b is None or (a is not None and (a[:3], i) < (b[:3], j))

    def _play(self, winner: int, building: bool = False) -> None:
        at = (winner + len(self.runs)) // 2
        while at > 0:
            if self.losers[at] == -1 and building:
                self.losers[at] = winner
                return
            if self._before(self.losers[at], winner):
                self.losers[at], winner = winner, self.losers[at]
            at //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (entry := self.heads[top := self.losers[0]]) is not None:
            yield entry
            self.heads[top] = next(self.runs[top], None)
            self._play(top)


def capture_index(spark: SparkSession, folder: str, bounds: list[tuple[str, str, int]]) -> DataFrame:
    """Read the archives below ``folder`` into one index in order of URL key and time.

    Each archive gives a sorted run, cut at ``bounds``; each range of keys is then merged from
    the runs by a loser tree. The global order is that of ``range_no`` and ``position``. No
    task holds more than one range, or one archive. An empty folder gives an empty index.
    """
    shared = spark.sparkContext.broadcast(bounds)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                entries = sorted(_entries(name.as_py().rpartition("/")[2], content.as_py()), key=lambda e: e[:3])
                places = np.zeros(len(entries), int)
                at = 0
                for i, entry in enumerate(entries):
                    while at < len(shared.value) and shared.value[at] <= entry[:3]:
                        at += 1
                    places[i] = at
                for place in np.unique(places):
                    part = entries[np.searchsorted(places, place) : np.searchsorted(places, place, "right")]
                    sink = pa.BufferOutputStream()
                    table = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), INDEX)], schema=INDEX)
                    with pa.ipc.new_stream(sink, INDEX) as writer:
                        writer.write_batch(table)
                    yield pa.RecordBatch.from_arrays([pa.array([int(place)], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["range_no", "run"])

    def merged(table: pa.Table) -> pa.Table:
        opened = [pa.ipc.open_stream(run.as_py()).read_all() for run in table["run"]]
        rows = list(LoserTree([zip(*(column.to_pylist() for column in run.columns)) for run in opened]))
        columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), INDEX)]
        return pa.Table.from_arrays([pa.array([table["range_no"][0].as_py()] * len(rows)), pa.array(range(len(rows)), pa.int64()), *columns], ["range_no", "position", *INDEX.names])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    schema = "range_no long, position long, url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long"
    return files.mapInArrow(runs, "range_no long, run binary").groupBy("range_no").applyInArrow(merged, schema)


def range_bounds(pages: DataFrame, n: int, captured: F.Column) -> list[tuple[str, str, int]]:
    """Keys that cut the index into ranges of about ``RANGE_ENTRIES``, from a bounded sample.

    Time and id belong to the key, so that a URL captured very often is cut as well.
    """
    ranges = min(n // RANGE_ENTRIES + 1, MAX_RANGES)
    if ranges == 1:
        return []
    sample = pages.select("url", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "page_id").where("page_id is not null").sample(min(1.0, 30 * ranges / n), 11)
    keys = sorted((url_key(row.url), row.date or "", row.page_id) for row in sample.toLocalIterator())
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list the captures in order.

    The pages have no time of capture; the crawl is taken to fetch one a second, by page_id.
    """
    pages = load(spark, data_dir, "pages")
    captured = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("page_id"))
    folder = scratch_dir(spark, "warc")
    n = write_archives(pages, folder, captured)
    index = capture_index(spark, folder, range_bounds(pages, n, captured))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "range_no", "position")
