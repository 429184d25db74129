"""WARC archives of web pages: written with one compressed member a record, read with salvage of damaged files."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.llm.storage import read_bytes, write_bytes

#: An empty compressed member, which stands between records and which readers skip.
BETWEEN = gzip.compress(b"", mtime=0)
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
#: Says that a revisit was told by its payload's digest.
SAME_DIGEST = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes read at a time.
PIECE = 1 << 13
#: Records passed on at a time by a reader.
BATCH = 500


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a compressed member; a revisit names the page that holds the payload instead of it.

    ``date`` is a time in UTC, such as 2026-11-01T02:00:00Z.
    """
    revisit = refers_to is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]+", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Payload-Length": str(len(payload)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_DIGEST}
    body = b"" if revisit else payload
    headers["Content-Length"] = str(len(body))
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n", 3, mtime=0)


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The record at ``at`` and where it ends; ValueError if it fails a check."""
    split = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or split < 0:
        raise ValueError("no record header")
    lines = data[at:split].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = split + 4 + int(headers["content-length"])
    payload = data[split + 4 : end]
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and stated.startswith("sha1:") and stated[5:] != digest(payload):
        raise ValueError("payload digest differs")
    return Record(headers, payload), end + 4


def _stretches(text: bytes) -> list[tuple[int, int, list[Record] | str]]:
    """(start, end, records) of sound stretches of a member's text, and (start, end, reason) of those between."""
    out, place = [], 0
    while place < len(text):
        try:
            one, end = _parse(text, place)
            found = [one]
        except ValueError as error:
            following = text.find(VERSION, place + 1)
            found, end = str(error), following if following >= 0 else len(text)
        if out and type(out[-1][2]) is type(found):
            start, _, before = out.pop()
            if isinstance(before, list):
                before += found
            out.append((start, end, before))
        else:
            out.append((place, end, found))
        place = end
    return out


def _slowly(data: bytes, at: int, marks: list[int]) -> tuple[bytes, list[int]]:
    """Text of the member at ``at`` up to any damage; where in the file its first ``marks`` bytes have been read.

    An error takes with it what the same call has decompressed, so the bytes before it are read one by one.
    """
    stream, text, places, end, piece = zlib.decompressobj(wbits=31), bytearray(), [], at, PIECE
    while end < len(data) and not stream.eof:
        before = stream.copy() if piece > 1 else None
        try:
            part = stream.decompress(data[end : end + piece])
        except zlib.error:
            part = None
        reached = part is not None and len(places) < len(marks) and len(text) + len(part) >= marks[len(places)]
        if before and (part is None or reached):
            stream, piece = before, 1
            continue
        if part is None:
            break
        text += part
        end += piece
        while len(places) < len(marks) and len(text) >= marks[len(places)]:
            places.append(end)
        if reached:
            piece = PIECE
    return bytes(text), places


def _member(data: bytes, at: int) -> tuple[list[tuple[int, int, list[Record] | str]], int, str]:
    """Stretches of the compressed member at ``at``, by their bytes in the file, where they end, and any damage there."""
    stream, parts, end, why = zlib.decompressobj(wbits=31), [], at, ""
    # what a stream hasn't used is copied, so it gets no more than a piece of the file at a time
    while not stream.eof and not why:
        if end >= len(data):
            why = "member is cut off"
            break
        try:
            parts.append(stream.decompress(data[end : end + PIECE]))
        except zlib.error as error:
            why = f"damaged member: {error}"
        end += PIECE
    end = min(end, len(data)) - len(stream.unused_data)
    found = _stretches(_slowly(data, at, [])[0] if why else b"".join(parts))
    if not why and len(found) < 2:
        return [(at, end, found[0][2] if found else [])], end, ""
    if "incorrect" in why and [len(x) for *_, x in found if isinstance(x, list)] == [1] == [len(found)]:
        # the checksum differs, and there is no other record that the damage could be in
        raise ValueError(why)
    if why and found and isinstance(found[-1][2], str):
        found.pop()
    if not found:
        raise ValueError(why)
    places = [at, *_slowly(data, at, [stop for _, stop, _ in found])[1]]
    if not why:
        places[-1] = end
    return [(a, b, x) for a, b, (*_, x) in zip(places, places[1:], found)], places[-1], why


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """(start, end, record) of every sound record, and (start, end, reason) of every gap between them.

    After a failed check the search goes on at the next version line of the member's text, so one damaged record
    costs no other, however many a member holds. Where the compressed bytes themselves are damaged, the records
    before that place are kept, and the search goes on at the next byte that may begin a member or a version line;
    the rest of that member can't be decompressed. If a member of several records fails its checksum alone, those
    that pass their own checks are kept. Records that lie together share their start and end. Gaps and stretches
    of records cover the whole file.
    """
    at, bad, why = 0, None, ""
    starts = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                found, end, damage = _member(data, at)
            else:
                one, end = _parse(data, at)
                found, damage = [(at, end, [one])], ""
        except ValueError as error:
            found, end, damage = [], at, str(error)
        for start, stop, x in found:
            if isinstance(x, str):
                if bad is None:
                    bad, why = start, x
                continue
            if bad is not None:
                yield bad, start, why
                bad = None
            for one in x:
                yield start, stop, one
        if damage:
            if bad is None:
                bad, why = end, damage
            following = starts.search(data, max(end, at + 1))
            end = following.start() if following else len(data)
        at = end
    if bad is not None:
        yield bad, len(data), why


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to archives at ``path``.

    Of the pages with equal payloads the one with the largest page_id is a response, the others are revisits
    that refer to it. Null pages have an empty payload, and null addresses an empty one. Only ids and digests
    are compared, and the payloads meet the outcome by page_id, so one page with very many copies is no burden.
    All records carry ``date``, when the pages were fetched (with its time zone), or else the time of this call.
    """
    fetched = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    own = pages.select("page_id", "url", payload.alias("payload"))
    digests = own.select("page_id", F.sha1("payload").alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = digests.join(latest, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()

    @F.pandas_udf("binary")
    def packed(ids: pd.Series, urls: pd.Series, payloads: pd.Series, refer: pd.Series) -> pd.Series:
        return pd.Series([record(i, u, p, r and int(r), fetched) for i, u, p, r in zip(ids, urls, payloads, refer)], dtype=object)

    joined = own.join(revisits, "page_id", "left")
    # as text, an id keeps all its digits where a column with nulls would become floating point
    write_bytes(joined.select(packed("page_id", "url", "payload", F.col("refers_to").cast("string"))), path, BETWEEN)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every sound record and every gap of the archives at ``path``.

    Columns: file, start, end (bytes of the file), page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload (null for revisits, or if ``payloads`` is false), and gap: null for records, else why
    the bytes from start to end were put aside.
    """

    def number(headers: dict[str, str], name: str) -> int | None:
        found = re.search(r"(-?\d+)>?$", headers.get(name, ""))
        return int(found[1]) if found else None

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for start, end, x in salvage(data):
                    if isinstance(x, str):
                        rows.append((file, start, end, *[None] * 7, x))
                    else:
                        h = x.headers
                        kind, sha = h.get("warc-type"), h.get("warc-payload-digest", "").removeprefix("sha1:")
                        own = x.payload if payloads and kind != "revisit" else None
                        length = number(h, "payload-length")
                        rows.append((file, start, end, number(h, "warc-record-id"), h.get("warc-target-uri"), kind, number(h, "warc-refers-to"), sha, len(x.payload) if length is None else length, own, None))
                    if len(rows) >= BATCH:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names, dtype=object)

    schema = "file string, start long, end long, page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, gap string"
    names = [c.split()[0] for c in schema.split(", ")]
    return read_bytes(spark, path).mapInPandas(of, schema)
