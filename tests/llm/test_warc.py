import gzip
import random

from propensio.llm import warc
from propensio.sources.tables import fresh_location

DATE = "2026-11-01T02:00:00Z"


def test_round_trip_with_revisits(spark):
    pages = [(i, f"http://host/{i} \n?", h) for i, h in enumerate([None, "", "a", "b", "a", "a", "é\r\n\r\nWARC/1.1\r\n", "b", "x" * 200_000, "unique"])]
    pages.append((2**60 + 1, None, "unique"))
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as payload", "2 as digest", "3 as refers_to")
    path = fresh_location(spark, "warc")
    warc.write_archives(df.repartition(3), path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(pages) and not any(r.gap for r in rows)
    last = {h or "": i for i, _, h in sorted(pages)}
    body = {i: (h or "") for i, _, h in pages}
    for r in rows:
        text = body[r.page_id]
        revisit = last[text] != r.page_id
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == (last[text] if revisit else None)
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), warc.digest(text.encode()))
        assert r.payload == (None if revisit else text.encode())


def test_salvage_recovers_all_records_but_the_damaged(spark):
    own = [warc.record(i, "u", random.Random(i).randbytes(500), None, DATE) for i in range(6)]
    plain = gzip.decompress(own[5])
    cut = own[1][:60] + own[1][70:]
    data = b"junk" + own[0] + warc.BETWEEN + cut + own[2] + own[3][:100] + own[4] + plain + plain.replace(b"sha1:", b"sha1:X") + own[0][:-30]
    found = list(warc.salvage(data))
    assert [x.headers["warc-record-id"] for *_, x in found if isinstance(x, warc.Record)] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
    gaps = [(a, b) for a, b, x in found if isinstance(x, str)]
    assert gaps[0] == (0, 4) and len(gaps) == 4 and gaps[-1][1] == len(data)
    assert list(warc.salvage(b"")) == []


def ids_and_gaps(data):
    found = list(warc.salvage(data))
    edges = sorted({(a, b) for a, b, _ in found})
    assert edges[0][0] == 0 and edges[-1][1] == len(data) and all(x[1] == y[0] for x, y in zip(edges, edges[1:]))
    return [int(x.headers["warc-record-id"][10:-1]) for *_, x in found if isinstance(x, warc.Record)], [(a, b) for a, b, x in found if isinstance(x, str)]


def test_salvage_of_members_that_hold_several_records():
    # made up for the test, and damaged on purpose
    bodies = [random.Random(i).randbytes(30_000) for i in range(3)]
    plain = [gzip.decompress(warc.record(i, "u", b, None, DATE)) for i, b in enumerate(bodies)]
    other = warc.record(3, "u", b"next member", None, DATE)
    altered = plain[1].replace(bodies[1][:9], b"otherwise")
    for level in (0, 6):
        whole = gzip.compress(b"".join(plain), level)
        assert ids_and_gaps(whole + other) == ([0, 1, 2, 3], [])
        ids, ((start, end),) = ids_and_gaps(gzip.compress(plain[0] + altered + plain[2], level) + other)
        assert ids == [0, 2, 3] and 30_000 < end - start < 31_000
        # only the checksum shows it
        ids, ((start, end),) = ids_and_gaps(whole[:-8] + bytes(4) + whole[-4:] + other)
        assert ids == [0, 1, 2, 3] and len(whole) - 20 < start < end == len(whole)
        # cut off within the second record
        ids, ((start, end),) = ids_and_gaps(whole[:45_000] + other)
        assert ids == [0, 3] and 30_000 < start < 31_000 and end == 45_000
    alone = gzip.compress(plain[0])
    assert ids_and_gaps(alone[:-8] + bytes(8) + other) == ([3], [(0, len(alone))])


def test_empty(spark):
    path = fresh_location(spark, "warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_headers_that_other_readers_need():
    own, copy = (next(warc.salvage(warc.record(2, "u", b"text", refers, DATE)))[2].headers for refers in (None, 1))
    assert own["warc-date"] == copy["warc-date"] == DATE
    assert copy["warc-profile"].endswith("/revisit/identical-payload-digest") and "warc-profile" not in own
