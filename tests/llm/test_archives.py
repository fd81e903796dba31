"""Archives: an exact round trip, and a directory that other tools read."""

import hashlib
import zipfile

from bazaarlens.llm.archives import read_archives, write_archives


def test_round_trip(spark, tmp_path):
    long = "é<p>" * 60
    rows = [(5, "http://a/ü?q=1 2%", long), (3, None, long), (None, "u\r\nv", long), (7, "x", None), (8, "x", ""), (9, "x", "short"), (10, "x", "short"), (11, "x", "b" * 99 + "\r\n\r\n"), (3, None, long)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = write_archives(df, str(tmp_path / "archives"))
    out = read_archives(written).collect()
    assert len(out) == len(rows)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted([(r["page_id"], r["url"]) for r in out], key=key) == sorted([r[:2] for r in rows], key=key)
    for r in out:
        body = next((h or "").encode() for i, u, h in rows if (i, u) == (r["page_id"], r["url"]))
        revisit = r["page_id"] in (5, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else body)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
    for path in (r["path"] for r in written.collect()):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None and len(archive.namelist()) == 2
    assert read_archives(write_archives(df.limit(0), str(tmp_path / "none"))).count() == 0
