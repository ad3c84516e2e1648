"""Write web pages as WARC archives, read them back, and merge their capture indexes into one ordered history.

Of pages with equal payloads one is stored whole, as a ``response``; the others are ``revisit`` records that name
it.  Spark's text writer makes the files, so they may lie in any store that Spark reaches and a lost executor's
files are written again.  Reading an archive gives a run of captures sorted by URL key and time.  The runs are cut
at common key ranges, and each range merges its pieces of all runs with a loser tree, so the whole is in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import by_batch, read_table
from ledgerline.session import fresh_folder

#: Records in one archive file.
FILE_RECORDS = 2000

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CAPTURE_COLUMNS = ("url_key string, captured_at string, url string, page_id long, record_type string, refers_to long, "
                   "payload_bytes long, payload_digest string")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column as 32 upper-case base32 letters."""
    digest = F.sha1(payload)
    letters = []
    for start in range(1, 41, 5):
        bits = F.conv(F.substring(digest, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, folder: str, smallest: int = 0) -> None:
    """Write ``pages`` (page_id, url, html, captured_at) as gzipped WARC files into the new ``folder``.

    Of pages with equal payloads of at least ``smallest`` bytes the largest page_id is stored whole; rows that
    share that id are all stored whole.  A null html is an empty payload, and pages without an id are revisits
    if any page with an id has their payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
                        "captured_at", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    kept = rows.where(F.col("size") >= smallest).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
    marked = rows.join(kept.where("n > 1 AND kept IS NOT NULL").drop("n"), "digest", "left")
    revisit = F.coalesce((F.col("size") >= smallest) & ~F.col("page_id").eqNullSafe(F.col("kept")) & F.col("kept").isNotNull(),
                         F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        header("WARC-Date", F.col("captured_at")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("kept"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")), header("Content-Length", block),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")))
    (marked.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an uncompressed archive."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        start = end + 4
        stop = start + int(headers["content-length"])
        if archive[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the WARC record at byte {at} has a wrong length")
        yield headers, archive[start:stop]
        at = stop + 4


def url_key(url: str) -> str:
    """A URL with its host names reversed, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _page(urn: str | None) -> int | None:
    return int(urn.rpartition(":")[2].rstrip(">")) if urn else None


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    """One index row; fails if a stored payload doesn't match its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    kind = headers["warc-type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {headers.get('warc-record-id')}")
    size = int(http.rpartition(b"Content-Length: ")[2])
    url = headers.get("warc-target-uri")
    return (url_key(url or ""), headers.get("warc-date") or "", url, _page(headers.get("warc-record-id")), kind,
            _page(headers.get("warc-refers-to")), size, digest)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[3] is None, row[3] or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in all archives of ``folder``; those of one archive form a run and are sorted."""
    names = [part.split()[0] for part in CAPTURE_COLUMNS.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def runs(batch: pa.RecordBatch) -> dict[str, object]:
        rows, run = [], []
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = sorted((_capture(*record) for record in records(gzip.decompress(content))), key=_order)
            rows += found
            run += [path] * len(found)
        return {"run": run, **dict(zip(names, zip(*rows) if rows else [[]] * len(names)))}

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(by_batch(runs, ["run", *names], [pa.string(), *types]), f"run string, {CAPTURE_COLUMNS}")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row costs one comparison per level of the tree."""
    count = len(runs)
    heads = [iter(run) for run in runs]
    current = [next(head, None) for head in heads]
    keys = [(row is None, _order(row) if row else (), i) for i, row in enumerate(current)]
    losers = [-1] * count

    def play(i: int) -> int:
        """Send run ``i`` up the tree; returns the winner, or -1 if it waits for an opponent."""
        node = (i + count) // 2
        while node:
            if losers[node] < 0:
                losers[node] = i
                return -1
            if keys[losers[node]] < keys[i]:
                losers[node], i = i, losers[node]
            node //= 2
        return i

    winner = -1 if count else None
    for i in range(count):
        winner = play(i)
    while count and current[winner] is not None:
        yield current[winner]
        current[winner] = row = next(heads[winner], None)
        keys[winner] = (row is None, _order(row) if row else (), winner)
        winner = play(winner)


def capture_history(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page id, merged from their sorted runs.

    Ranges split between captures of one URL too, so a URL with very many captures is no single task.
    """
    names = [name for name in runs.columns if name != "run"]

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: dict[str, list[tuple]] = {}
        for frame in frames:
            for run, rows in frame.astype(object).where(frame.notna(), None).groupby("run", sort=False):
                pieces.setdefault(run, []).extend(rows[names].itertuples(index=False, name=None))
        for piece in pieces.values():
            piece.sort(key=_order)  # a piece is in order already unless the shuffle delivered it in parts
        yield pd.DataFrame(list(merge_runs(list(pieces.values()))), columns=names)

    ranges = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInPandas(merged, CAPTURE_COLUMNS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` and return their merged capture history.

    The pages carry no capture time; as their ids grow with time, the id counts as seconds.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html", F.date_format(
        F.timestamp_seconds(F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"))
    archives = fresh_folder(spark, "archives")
    write_archives(pages, archives)
    return capture_history(read_runs(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
