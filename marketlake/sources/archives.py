"""Per-symbol candle archives (tar.gz holding one CSV): audit and scan.

The archive folder is read as rows of (path, content). Python runs on the
executors only to open the tar and gzip layers; the CSV lines it returns are
typed with native column expressions. Nothing is ever deleted: bad archives are
reported with a status and planned as cold starts.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.ist import parse_archive_time
from marketlake.functions.numbers import text_to_double
from marketlake.schemas import CANDLE_COLUMNS, CANDLE_CSV_HEADER

ARCHIVE_SUFFIX = ".tar.gz"
LINES_PER_BATCH = 50_000


def _stem(path: str) -> str:
    return path.rsplit("/", 1)[-1][: -len(ARCHIVE_SUFFIX)]


def _lines(raw: bytes) -> list[str]:
    text = raw.decode("utf-8", errors="replace")
    out = text.split("\n")
    return [ln[:-1] if ln.endswith("\r") else ln for ln in out]


def read_archive(content: bytes | None, stem: str) -> tuple[str, list[str] | None]:
    """(status, data lines) of one archive; lines only when the status is 'ok'."""
    if not content:
        return "unreadable", None
    try:
        members: dict[str, bytes] = {}
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as plain:
            with tarfile.open(fileobj=plain, mode="r:") as tar:
                for m in tar:
                    f = tar.extractfile(m) if m.isfile() else None
                    data = f.read() if f is not None else b""
                    if m.name == stem + ".csv":
                        members.setdefault(m.name, data)
            while plain.read(1 << 20):  # the checksum and length stand at the very end
                pass
    except (tarfile.TarError, OSError, EOFError, ValueError, zlib.error):
        return "unreadable", None
    if stem + ".csv" not in members:
        return "missing_member", None
    lines = _lines(members[stem + ".csv"])
    if not lines or lines[0] != CANDLE_CSV_HEADER:
        return "malformed", None
    data = [ln for ln in lines[1:] if ln != ""]
    if not data:
        return "empty", []
    return "ok", data


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            stem = _stem(path)
            status, data = read_archive(content, stem)
            n = len(data) if status == "ok" else (0 if status == "empty" else None)
            rows.append((path, stem.replace("_", ":", 1), status, n))
        yield pd.DataFrame(rows, columns=["path", "symbol", "status", "n_rows"]).astype({"n_rows": "Int64"})


def _time_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            stem = _stem(path)
            status, data = read_archive(content, stem)
            times = [line.split(",", 1)[0] for line in data or ()]
            yield pd.DataFrame({"path": [path], "symbol": [stem.replace("_", ":", 1)], "status": [status], "times": [times]})


def _line_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            stem = _stem(path)
            status, data = read_archive(content, stem)
            if status != "ok":
                continue
            symbol = stem.replace("_", ":", 1)
            for start in range(0, len(data), LINES_PER_BATCH):
                part = data[start:start + LINES_PER_BATCH]
                yield pd.DataFrame({
                    "path": path, "symbol": symbol,
                    "line": range(start + 1, start + 1 + len(part)), "text": part})


def _archives(files: DataFrame) -> DataFrame:
    n = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return (files.filter(F.col("path").endswith(ARCHIVE_SUFFIX))
            .select("path", "content").repartition(n, "path"))


def archive_audit(files: DataFrame) -> DataFrame:
    """Status of every '.tar.gz' archive: ok, empty, malformed, missing_member or unreadable."""
    return _archives(files).mapInPandas(
        _audit_batches, "path string, symbol string, status string, n_rows bigint")


def archive_ends(files: DataFrame) -> DataFrame:
    """Status of every archive and its last bar with a readable time, from one reading of the files."""
    read = _archives(files).mapInPandas(_time_batches, "path string, symbol string, status string, times array<string>")
    return read.select("path", "symbol", "status", F.array_max(F.transform("times", parse_archive_time)).alias("last_ts"))


def archive_lines(files: DataFrame) -> DataFrame:
    """Raw data lines of every usable archive, numbered from 1 after the header."""
    return _archives(files).mapInPandas(
        _line_batches, "path string, symbol string, line bigint, text string")


def archive_scan(files: DataFrame, keep_path: bool = False) -> DataFrame:
    """Typed candle rows of usable archives; unparseable fields become NULL."""
    lines = archive_lines(files)
    fields = F.split(F.col("text"), ",", -1)
    typed = [text_to_double(F.get(fields, i + 1)).alias(c) for i, c in enumerate(CANDLE_COLUMNS)]
    cols = (["path"] if keep_path else []) + ["symbol", "line"]
    return lines.select(*cols, parse_archive_time(F.get(fields, 0)).alias("ts"), *typed)
