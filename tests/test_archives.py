"""Archive audit and scan on damaged inputs, and the write/scan round trip."""

import datetime as dt
import io
import tarfile
import tempfile
from marketlake.sources.archives import archive_audit, archive_ends, archive_scan

HEADER = "timestamp,open,high,low,close,volume\n"


def tar_gz(members: dict) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, text in members.items():
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def files(spark, items):
    rows = [(p, dt.datetime(2025, 1, 1), len(c), c) for p, c in items]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def test_audit_statuses_and_scan(spark):
    # Made-up archives for the test, including deliberately damaged ones.
    good = tar_gz({"NSE_A-EQ.csv": HEADER + "2024-10-01T09:15:00.000000+0530,1,2,0.5,1.5,10\n"
                   "2024-10-01T09:16:00.000000+0530,1,2,0.5,nan,\n\n"
                   "2024-10-01T09:16:00.000000+0530,1,2,0.5,nan,\n"})
    items = [
        ("d/NSE_A-EQ.tar.gz", good),
        ("d/NSE_B-EQ.tar.gz", good[: len(good) // 2]),
        ("d/NSE_C-EQ.tar.gz", tar_gz({"other.csv": HEADER})),
        ("d/NSE_D-EQ.tar.gz", tar_gz({"NSE_D-EQ.csv": HEADER})),
        ("d/NSE_E-EQ.tar.gz", b""),
        ("d/NSE_F-EQ.tar.gz", b"plain text, not an archive"),
        ("d/NSE_G-EQ.tar.gz", tar_gz({"NSE_G-EQ.csv": "ts,o,h,l,c,v\n1,2,3,4,5,6\n"})),
        ("d/NSE_A-EQ.tar.gz.tmp", good),
    ]
    df = files(spark, items)
    audit = {r["path"]: (r["symbol"], r["status"], r["n_rows"]) for r in archive_audit(df).collect()}
    assert audit == {
        "d/NSE_A-EQ.tar.gz": ("NSE:A-EQ", "ok", 3),
        "d/NSE_B-EQ.tar.gz": ("NSE:B-EQ", "unreadable", None),
        "d/NSE_C-EQ.tar.gz": ("NSE:C-EQ", "missing_member", None),
        "d/NSE_D-EQ.tar.gz": ("NSE:D-EQ", "empty", 0),
        "d/NSE_E-EQ.tar.gz": ("NSE:E-EQ", "unreadable", None),
        "d/NSE_F-EQ.tar.gz": ("NSE:F-EQ", "unreadable", None),
        "d/NSE_G-EQ.tar.gz": ("NSE:G-EQ", "malformed", None),
    }
    rows = archive_scan(df).orderBy("line").collect()
    assert [(r["line"], r["close"], r["volume"]) for r in rows] == [(1, 1.5, 10.0), (2, None, None), (3, None, None)]
    assert rows[0]["ts"] == dt.datetime(2024, 10, 1, 3, 45)
    ends = {r["path"]: (r["symbol"], r["status"], r["last_ts"]) for r in archive_ends(df).collect()}
    assert ends == {path: (symbol, status, dt.datetime(2024, 10, 1, 3, 46) if status == "ok" else None) for path, (symbol, status, _) in audit.items()}
