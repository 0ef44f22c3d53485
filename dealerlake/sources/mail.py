"""Exported mail messages: choosing the daily report mail and decoding its attachments.

Messages are rows ``(id, subject, received_at, parts)`` where ``parts`` is an array of
``(filename, mime_type, data)`` and ``data`` holds the URL-safe base64 body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Subject of the daily tender-results report; the date sits between the two parts.
REPORT_SUBJECT_PREFIX = "Raport dzienny z dnia "
REPORT_SUBJECT_SUFFIX = " - profil Wyniki przetargów"
EXCEL_MIME = "application/vnd.ms-excel"


def _subject_pattern(prefix: str, suffix: str) -> str:
    return "\\Q" + prefix + "\\E(\\d{4}-\\d{2}-\\d{2})\\Q" + suffix + "\\E"


def select_report_messages(messages: DataFrame, prefix: str = REPORT_SUBJECT_PREFIX,
                           suffix: str = REPORT_SUBJECT_SUFFIX) -> DataFrame:
    """One report message per report date: the latest received, ties to the smallest id.

    A message is a report when its subject contains ``prefix``, a ``YYYY-MM-DD`` date and
    ``suffix`` (anything may come before, such as ``Fwd: ``); dates that are not real
    calendar dates are ignored.
    """
    pattern = _subject_pattern(prefix, suffix)
    found = messages.where(F.col("subject").rlike(pattern)).withColumn(
        "report_date", F.try_to_date(F.regexp_extract("subject", pattern, 1), "yyyy-MM-dd"))
    w = Window.partitionBy("report_date").orderBy(F.col("received_at").desc(),
                                                  F.col("id").asc())
    chosen = (found.where(F.col("report_date").isNotNull())
              .withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1))
    return chosen.select("report_date", "id", "subject", "received_at")


def decode_urlsafe_base64(c):
    """URL-safe base64 text (``-`` and ``_``) to bytes; padding may be present or not."""
    return F.unbase64(F.translate(c, "-_", "+/"))


def extract_attachments(messages: DataFrame, mime: str = EXCEL_MIME) -> DataFrame:
    """Named parts whose MIME type contains ``mime``, decoded, with their position.

    Columns: ``id``, ``part_index`` (0-based position in ``parts``), ``filename``,
    ``mime_type``, ``content`` (bytes) and ``size``.
    """
    parts = messages.select("id", F.posexplode("parts").alias("part_index", "part"))
    named = parts.where(
        F.col("part.filename").isNotNull() & (F.col("part.filename") != "")
        & F.coalesce(F.col("part.mime_type").contains(mime), F.lit(False)))
    decoded = named.select(
        "id", F.col("part_index").cast("int"), F.col("part.filename").alias("filename"),
        F.col("part.mime_type").alias("mime_type"),
        decode_urlsafe_base64(F.col("part.data")).alias("content"))
    return decoded.withColumn("size", F.length("content").cast("long"))


# Leading bytes of the two spreadsheet containers: zip (``.xlsx``) and OLE2 (legacy ``.xls``).
ZIP_MAGIC = bytes.fromhex("504b0304")
OLE2_MAGIC = bytes.fromhex("d0cf11e0a1b11ae1")


def container_format(content) -> "F.Column":
    """``xlsx`` for a zip container, ``xls`` for an OLE2 one, else ``unknown``."""
    head = F.substring(content, 1, 8)
    return (F.when(F.substring(content, 1, 4) == F.lit(ZIP_MAGIC), F.lit("xlsx"))
            .when(head == F.lit(OLE2_MAGIC), F.lit("xls")).otherwise(F.lit("unknown")))
