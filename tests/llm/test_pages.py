"""Web archives and address rules on small made-up pages."""

import gzip
import hashlib
import io

from tillroll.llm import url_rules, warc

HTML = "<html>" + "é" * 200 + "</html>"


def _pages(spark):
    rows = [(5, "http://a.b/x y", HTML), (3, None, HTML), (9, "x", HTML), (1, "http://c", "short"), (2, "http://c", "short"), (4, "u", None), (6, "v", "")]
    rows += [(100 + i, f"http://h/{i}", str(i) * 3000) for i in range(40)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_archives_read_back_as_written(spark, tmp_path):
    manifest = warc.write_archives(_pages(spark), str(tmp_path))
    for split in (700, 1 << 25):
        got = {r.page_id: r for r in warc.read_archives(manifest, split_bytes=split).collect()}
        assert len(got) == 47 and manifest.count() <= 8
        for page in _pages(spark).collect():
            data, record = (page.html or "").encode(), got[page.page_id]
            assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert record.record_type == ("revisit" if page.page_id in (5, 9) else "response")
            assert record.refers_to == (3 if page.page_id in (5, 9) else None)
            assert record.payload == (None if page.page_id in (5, 9) else data)
    assert warc.read_archives(warc.write_archives(_pages(spark).limit(0), str(tmp_path))).count() == 0


def test_only_whole_records_count():
    record = gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")
    # Damaged on purpose: loose magic bytes, another gzip file and a cut-off record.
    file = warc.MAGIC + b"??" + record + gzip.compress(b"something else") + record + record[:20]
    assert len(list(warc.members(io.BytesIO(file), 0, len(file)))) == 2
    counts = [len(list(warc.members(io.BytesIO(file), a, a + 7))) for a in range(0, len(file), 7)]
    assert sum(counts) == 2


def test_longest_fitting_rule_decides(spark):
    rules = url_rules.rule_table(spark, [("block", "net", "/"), ("allow", "example.net", "/en"), ("block", "a.org", "/")])
    urls = ["http://X.Example.NET/enter?q", "ftp://example.net", "https://q.net/", "http://ba.org/", "http://a.org/#x", "nothing", None, "http://net/", "http://a.org://net/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()}
    assert got[0] == ("x.example.net", "/enter", "example.net/en", "allow")
    assert got[1] == ("example.net", "", None, "allow")
    assert [got[i][3] for i in (2, 3, 4)] == ["block", "allow", "block"]
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2] == "net/" and got[8][0] == "a.org:"
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0)).collect()} == {"allow"}
