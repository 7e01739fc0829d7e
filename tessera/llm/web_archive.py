"""WARC archives of web pages and a merged index of their captures.

Pages are written as WARC 1.1 records. Of captures with equal payloads one is a
response and the others are revisit records that refer to it. Spark's text
writer lays the records out (each ends in the blank lines that WARC asks for),
so archives go to any store that Spark can write, gzip-compressed.

The index is built from the archives themselves. Reading an archive gives a run
of its captures sorted by URL key and time. Runs are cut at common boundaries
of key and time, and each range merges its k runs with a loser tree. Ranges in
order give the whole capture history; a URL with very many captures spans
several ranges, as boundaries include the time.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always stored whole.
REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 5000
#: Captures per index range at most, on average; a task merges one range at a time.
RANGE_CAPTURES = 200_000
#: Captures sampled per index range to choose its boundaries.
SAMPLED = 100

_END = "\r\n\r\n"
_ID = re.compile(rb"<urn:capture:(-?\d*)>")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels in reverse, then the rest in lower case (``org,example,www)/a?b``)."""
    plain = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", ""))
    host = F.regexp_extract(plain, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(plain, F.length(host) + 1))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", time_col: str = "captured_at") -> None:
    """Write one record per row of ``pages`` under ``path``; a null page has an empty payload.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the capture with the
    largest id is the response. Rows that share that id are all responses, and
    so are all captures if none has an id.
    ``time_col`` is a timestamp. Other columns are not stored.
    """
    payload = F.coalesce(html_col, F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(id_col).alias("number"),
        F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"),
        F.date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
        F.octet_length(payload).alias("bytes"),
    )
    stored = rows.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
    first = stored.agg(F.count("*").alias("captures"), F.max(F.struct("number", "id", "uri", "date")).alias("first")).filter("captures > 1")
    known = rows.join(first.select("digest", "first"), "digest", "left")
    revisit = (F.col("bytes") >= REVISIT_BYTES) & (F.col("first.number") != F.col("number"))
    revisit = F.coalesce(revisit, F.col("first.number").isNotNull() & F.col("number").isNull())

    def named(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    http = F.concat_ws("\r\n", F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), named("Content-Length", F.col("bytes").cast("string")))
    block = F.concat(http, F.lit(_END), F.when(revisit, "").otherwise(F.col("payload")))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(number, F.lit("")), F.lit(">"))

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", urn(F.col("id"))),
        named("WARC-Target-URI", F.col("uri")),
        named("WARC-Date", F.col("date")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, named("WARC-Refers-To", urn(F.col("first.id")))),
        F.when(revisit, named("WARC-Refers-To-Target-URI", F.col("first.uri"))),
        F.when(revisit, named("WARC-Refers-To-Date", F.col("first.date"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        named("Content-Length", F.octet_length(block).cast("string")),
    )
    records = known.select(F.concat(header, F.lit(_END), block).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields and block of each record of a gzip-compressed archive, one record in memory at a time."""
    data = gzip.open(io.BytesIO(archive))
    while data.readline():  # the version
        fields = {}
        while (line := data.readline()) != b"\r\n":
            name, value = line[:-2].split(b": ", 1)
            fields[name] = value
        yield fields, data.read(int(fields[b"Content-Length"]))
        data.read(4)


def capture(fields: dict[bytes, bytes], block: bytes) -> dict:
    """Index entry of a record; the digest of a response is taken from its payload anew."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields[b"WARC-Type"] == b"revisit"
    refers = _ID.match(fields.get(b"WARC-Refers-To", b""))
    number = _ID.match(fields[b"WARC-Record-ID"])[1]
    return {
        "id": int(number) if number else None,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": fields[b"WARC-Payload-Digest"].decode()[5:] if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": "revisit" if revisit else "response",
        "refers_to": int(refers[1]) if refers and refers[1] else None,
        "url": fields[b"WARC-Target-URI"].decode(),
        "captured_at": fields[b"WARC-Date"].decode(),
    }


def merge_runs(runs: list[list], key) -> Iterator:
    """The entries of sorted runs in order, by a tournament in which each inner node keeps its loser."""
    k = len(runs)
    if not k:
        return
    sources = [iter(run) for run in runs]
    heads: list = [None] * k

    def advance(run: int) -> None:
        entry = next(sources[run], None)
        heads[run] = None if entry is None else (key(entry), run, entry)

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a][:2] < heads[b][:2])

    losers = [-1] * k
    for leaf in range(k):
        advance(leaf)
    for leaf in range(k):
        winner, node = leaf, (leaf + k) // 2
        while node and winner >= 0:
            if losers[node] < 0:
                losers[node], winner = winner, -1
            elif wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        if winner >= 0:
            losers[0] = winner
    while heads[winner := losers[0]] is not None:
        yield heads[winner][2]
        advance(winner)
        node = (winner + k) // 2
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def capture_key(entry: dict) -> tuple:
    return entry["url_key"], entry["captured_at"], entry["id"] is not None, entry["id"] or 0


def python_url_key(url: str) -> str:
    """The same key as :func:`url_key`."""
    plain = re.sub(r"^[^:/?#]*://", "", url).lower()
    host = re.match(r"[^/?#]*", plain)[0]
    return ",".join(reversed(host.split("."))) + ")" + plain[len(host) :]


_ENTRY = "struct<id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint,url_key:string,captured_at:string>"


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the archives under ``path``, with its place in the global order.

    Columns id, payload_bytes, payload_digest, record_type, refers_to, url_key,
    captured_at, ``range`` and ``place``. Rows ordered by (range, place) are
    ordered by URL key, time and id. No archives give no rows.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def runs(batches) -> Iterator[list[dict]]:
        for batch in batches:
            for content in batch.column(0):
                entries = [capture(*record) for record in read_records(content.as_py())]
                for entry in entries:
                    entry["url_key"] = python_url_key(entry.pop("url"))
                yield sorted(entries, key=capture_key)

    entry_type = spark.createDataFrame([], f"entries array<{_ENTRY}>").schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_entries = to_arrow_schema(entry_type).field(0).type

    def store(batches):
        for run in runs(batches):
            yield pa.RecordBatch.from_arrays([pa.array([run], arrow_entries)], names=["entries"])

    folder = f"{path.rstrip('/')}-runs"
    archives.mapInArrow(store, entry_type).write.parquet(folder)
    stored = spark.read.schema(entry_type).parquet(folder)

    total = stored.agg(F.sum(F.size("entries"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // RANGE_CAPTURES)
    # A small sample: about SAMPLED captures per range.
    chance = min(1.0, ranges * SAMPLED / max(total, 1))
    keys = stored.select(F.explode("entries").alias("e")).select("e.url_key", "e.captured_at", "e.id").sample(chance, seed=1).collect()
    sample = sorted(capture_key(k.asDict()) for k in keys)
    bounds = sample[:: max(1, len(sample) // ranges)][1:]

    def cut(batches):
        for batch in batches:
            for run in batch.column(0):
                entries = run.as_py()
                sorted_keys = [capture_key(e) for e in entries]
                edges = [0, *(bisect.bisect_left(sorted_keys, b) for b in bounds), len(entries)]
                parts = [(i, entries[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], arrow_entries)], names=["range", "entries"])

    def merge(keys: tuple, table: pa.Table) -> pa.Table:
        merged = list(merge_runs(table.column("entries").to_pylist(), capture_key))
        columns = {f.name: pa.array([e[f.name] for e in merged], f.type) for f in arrow_entries.value_type}
        return pa.table(columns | {"range": pa.array([keys[0].as_py()] * len(merged), pa.int32()), "place": pa.array(range(len(merged)), pa.int64())})

    flat = _ENTRY[len("struct<") : -1].replace(":", " ") + ", range int, place bigint"
    return stored.mapInArrow(cut, f"range int, entries array<{_ENTRY}>").groupBy("range").applyInArrow(merge, flat)
