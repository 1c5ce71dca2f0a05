"""Unpack downloaded boundary archives on the executors.

An archive is rejected when it is an HTML error page, when it does not start
with the zip signature, or when the zip is broken; good archives emit one
row per member.  Archives whose members are already extracted are skipped
before any bytes are read.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = (
    "path STRING, status STRING, member STRING, size BIGINT, content BINARY"
)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, ctype, content in zip(batch["path"], batch["content_type"], batch["content"]):
            data = bytes(content) if content is not None else b""
            if ctype is not None and "html" in str(ctype).lower():
                rows.append((path, "rejected_html", None, None, None))
                continue
            if not data.startswith(b"PK"):
                rows.append((path, "rejected_not_zip", None, None, None))
                continue
            try:
                with zipfile.ZipFile(io.BytesIO(data)) as zf:
                    if zf.testzip() is not None:
                        raise zipfile.BadZipFile("bad member checksum")
                    members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
            except (zipfile.BadZipFile, EOFError, ValueError):
                rows.append((path, "rejected_broken", None, None, None))
                continue
            for name, blob in members:
                rows.append((path, "extracted", name, len(blob), blob))
        yield pd.DataFrame(rows, columns=["path", "status", "member", "size", "content"])


def unpack_archives(archives: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Members of every good archive, and one status row per rejected archive.

    ``archives`` has ``path``, ``content_type`` and ``content``; ``extracted``
    (column ``path``) lists archives already unpacked, which are skipped.
    """
    todo = archives.select("path", "content_type", "content")
    if extracted is not None:
        todo = todo.join(extracted.select("path").distinct(), "path", "left_anti")
    return todo.mapInPandas(_unpack, MEMBER_SCHEMA)


def read_archive_files(spark, folder: str, content_types: DataFrame | None = None) -> DataFrame:
    """Archives on disk as (path, content_type, content); types come from the download log."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    if content_types is None:
        return files.withColumn("content_type", F.lit(None).cast("string"))
    return files.join(content_types, "path", "left")
