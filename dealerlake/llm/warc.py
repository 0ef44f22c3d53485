"""Web archives (WARC): writing pages, and reading archives that may be damaged."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.session import ensure_importable, job_dir

BREAK = "\r\n"
RECORD_END = BREAK * 2
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
NEXT = re.compile(rb"WARC/\d\.\d\r\n|\x1f\x8b\x08")
GAP = "gap"
# An empty gzip member. Spark's text writer needs a separator, and this one adds no content.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
# Compressed bytes read at once.
STEP = 1 << 14
FIELDS = ("file string, offset long, length long, record_id string, record_type string, "
          "target_uri string, refers_to string, payload_digest string, payload_bytes long, "
          "payload binary, problem string")
COLUMNS = [field.split()[0] for field in FIELDS.split(", ")]


def _fields(**values: Column | str) -> Column:
    """Header lines; a null value leaves its line out, line breaks in values become blanks."""
    lines = []
    for name, value in values.items():
        value = F.lit(value) if isinstance(value, str) else value.cast("string")
        lines.append(F.concat(F.lit(name.replace("_", "-") + ": "),
                              F.regexp_replace(value, r"[\r\n]+", " ")))
    return F.concat_ws(BREAK, *lines, F.lit(""))


def _compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each record as a gzip member of its own."""
    for frame in frames:
        yield pd.DataFrame({"value": [gzip.compress(x, 6, mtime=0) for x in frame["value"]]})


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 1000,
                   records_per_file: int = 5000) -> None:
    """Write each page as a WARC 1.1 record to gzip files in the new folder ``path``.

    Of pages with the same content of at least ``least_bytes`` bytes, the one with the largest id is
    stored; the others become ``revisit`` records that refer to it. The content's SHA-1 (in
    hexadecimal digits) and size stand in every record. Null content is empty, a null URL is left
    out; rows that repeat the largest id are all stored. Each record is compressed by itself, so
    damage to one leaves the others readable. Spark's text writer commits whole tasks, so a lost
    executor leaves no partial file.
    """
    ensure_importable(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).cast("long").alias("bytes"))
    repeated = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
                .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("id") < F.col("kept"), F.lit(False))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"),
                      _fields(Content_Type="text/html; charset=utf-8", Content_Length=F.when(
                          ~revisit, F.col("bytes"))), F.lit(BREAK))
    block = F.concat(answer, F.when(revisit, "").otherwise(F.col("html")))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    head = _fields(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"), WARC_Record_ID=urn(F.col("id")),
        WARC_Date=F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("url"), WARC_Refers_To=F.when(revisit, urn(F.col("kept"))),
        WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/"
                                     "identical-payload-digest"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"), WARC_Payload_Length=F.col("bytes"),
        Content_Type="application/http; msgtype=response", Content_Length=F.octet_length("block"))
    record = F.concat(F.lit(f"WARC/1.1{BREAK}"), head, F.lit(BREAK), "block", F.lit(RECORD_END))
    (rows.withColumn("block", block).select(record.cast("binary").alias("value"))
     .mapInPandas(_compress, "value binary").select(F.col("value").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", records_per_file).text(path))


def _same_digest(stated: str, payload: bytes) -> bool:
    kind, _, value = stated.partition(":")
    if kind.lower() != "sha1":
        return True
    found = hashlib.sha1(payload)
    return value.lower() == found.hexdigest() or value.upper() == base64.b32encode(
        found.digest()).decode()


def _record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends; ValueError says what is wrong."""
    version = VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("header without end")
    fields = {}
    for line in data[version.end(): head_end].decode("utf-8", "replace").split(BREAK):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("header line without name")
        fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end: end + 4] != b"\r\n\r\n":
        raise ValueError("content length doesn't fit")
    payload = data[start:end]
    if fields.get("content-type", "").startswith("application/http"):
        _, _, payload = payload.partition(b"\r\n\r\n")
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest")
    if stated and kind != "revisit" and not _same_digest(stated, payload):
        raise ValueError("digest doesn't fit")
    size = fields.get("warc-payload-length", "") if kind == "revisit" else str(len(payload))
    return {"record_id": fields.get("warc-record-id"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": stated, "payload_bytes": int(size) if size.isdigit() else None,
            "payload": payload}, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at ``at``, and where it ends."""
    inflate, parts = zlib.decompressobj(31), []
    try:
        while not inflate.eof and at < len(data):
            parts.append(inflate.decompress(data[at: at + STEP]))
            at = min(at + STEP, len(data))
    except zlib.error as error:
        raise ValueError(f"gzip: {error}") from error
    if not inflate.eof:
        raise ValueError("gzip member without end")
    return b"".join(parts), at - len(inflate.unused_data)


def read_records(data: bytes) -> Iterator[dict]:
    """Records of an archive in order, and a ``gap`` for each stretch that can't be read.

    After a failed check the search goes on at the next version line or gzip member that starts a
    readable one; ``offset`` and ``length`` count bytes of the file, compressed ones if it is.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data[at: at + 2] == b"\x1f\x8b":
                content, end = _member(data, at)
                rows = list(read_records(content))
            else:
                row, end = _record(data, at)
                rows = [row]
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            following = NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "record_type": GAP, "problem": problem}
            gap = None
        for row in rows:
            yield row | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "record_type": GAP, "problem": problem}


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives in ``path``, plain or gzip, and the gaps between them.

    A damaged part becomes a row of type ``gap`` with its place and ``problem``; records after it
    are read. One file is in a task's memory at a time. ``payload`` False leaves contents out of
    the result; their digests are checked all the same. Empty files have no rows.
    """
    ensure_importable(spark)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, data in zip(frame["path"], frame["content"], strict=True):
                rows = []
                for row in read_records(data):
                    rows.append({"file": file} | row | ({} if payload else {"payload": None}))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=COLUMNS, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=COLUMNS, dtype=object)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInPandas(read, FIELDS))


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold, page by page."""
    path = job_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page(urn: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({urn}, '<urn:page:(.*)>', 1) as bigint)")

    return (read_archives(spark, path, payload=False).where(F.col("record_type") != GAP)
            .select(page("record_id").alias("page_id"), "payload_bytes",
                    F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
                    "record_type", page("refers_to").alias("refers_to")))
