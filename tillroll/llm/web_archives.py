"""Write pages as WARC archives and read archives back, also where payloads hold what looks like records.

Archives are read as text that is split wherever a line starts with the
archive format's name, so large files are read by many tasks.  Each piece may
begin a record or stand inside one.  The header of a piece says where the next
record would begin.  Each task follows these links through its part of a file;
pointer jumping joins the parts from the start of each file, which shows where
the true records are.  The other pieces are put back into the payloads they
come from.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import checkpointed, table
from tillroll.session import shared_dir

MAGIC = b"WARC/1."
BREAK = b"\n" + MAGIC
CRLF = b"\r\n"
RESPONSE, REVISIT = "response", "revisit"

# So many repeated pages are sent to every task at most; more of them are joined by shuffling.
MOST_SENT = 100_000

# The digits of numbers to the base 32, as Spark writes them and as RFC 4648 does.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

HEADER = {"record_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(), "url": pa.string(),
          "payload_bytes": pa.int64(), "payload_digest": pa.string()}
PLACE = {"path": pa.string(), "block": pa.int64(), "place": pa.int64()}
# ``span`` is the length of a piece, ``size`` that of the record which it may begin.
PIECE = PLACE | {"span": pa.int64(), "size": pa.int64(), "whole": pa.bool_()} | HEADER
SQL_TYPES = {pa.string(): "string", pa.int64(): "bigint", pa.bool_(): "boolean", pa.binary(): "binary"}


def _ddl(fields: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in fields.items())


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text's bytes in upper-case base 32, as archives give it."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), SPARK_DIGITS, BASE32_DIGITS)


def _urn(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.url_encode(key.cast("string")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> None:
    """Write one record per page to archive files in the folder ``path``, which must not exist yet.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is written in full; the others revisit it and have no payload.
    Pages with that same id are written in full too.  Null texts are empty;
    a null url has no header, and line breaks in one are percent-encoded.
    """
    told = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(text_col, F.lit("")).alias("text"))
    told = told.withColumn("digest", base32_sha1(F.col("text"))).withColumn("size", F.octet_length("text"))
    large = told.where(F.col("size") >= least_bytes).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1 and first is not null")
    repeats = large.join(first.drop("pages"), "digest").where(~F.col("id").eqNullSafe(F.col("first"))).distinct()
    repeats = checkpointed(repeats.select(F.col("id").alias("again"), F.col("digest").alias("same"), "first"))
    repeats = F.broadcast(repeats) if repeats.count() <= MOST_SENT else repeats
    told = told.join(repeats, F.col("id").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("same")), "left")

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    kind = F.when(F.col("first").isNull(), RESPONSE).otherwise(REVISIT)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(kind == RESPONSE, F.col("text")).otherwise(""))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    same = F.when(kind == REVISIT, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", F.coalesce(_urn(F.col("id")), F.lit("<urn:page:>"))),
        line("WARC-Date", now), line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Refers-To", _urn(F.col("first"))), line("WARC-Profile", same),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    told.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _parse(text: bytes) -> dict:
    """What the record says that begins with ``text`` (after the format's name); nothing if none can begin there."""
    head, blank, rest = text.partition(CRLF + CRLF)
    if not blank and text.endswith(CRLF + b"\r"):
        head = text[:-3]
    version, *lines = head.split(CRLF)
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in lines)}
    length = fields.get(b"content-length", b"")
    if version not in (b"0", b"1") or not length.isdigit():
        return {}
    length = int(length)
    payload, kind = rest[:length], fields.get(b"warc-type", b"").decode()
    declared = fields.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:")
    size, digest = None, declared
    if payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(CRLF + CRLF)
        told = [line.partition(b":")[2].strip() for line in http.split(CRLF) if line.lower().startswith(b"content-length:")]
        size = int(told[0]) if told and told[0].isdigit() else None
    if kind != REVISIT:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    names = {name: fields[key].decode(errors="replace") for name, key in (
        ("record_id", b"warc-record-id"), ("refers_to", b"warc-refers-to"), ("url", b"warc-target-uri")) if key in fields}
    return {"size": len(MAGIC) + len(head) + 4 + length + 4, "whole": len(rest) >= length, "record_type": kind, "payload_bytes": size,
            "payload_digest": digest, "payload": payload if kind != REVISIT else None, **names}


def _pieces(fields: dict[str, pa.DataType]):
    """The pieces of each file with their places, counted from the first piece of their part of the file."""
    schema = pa.schema(fields)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = None, 0
        for batch in batches:
            rows = []
            for path, block, text in zip(*(batch.column(c).to_pylist() for c in ("path", "block", "value")), strict=True):
                if (path, block) != part:
                    part, place = (path, block), 0
                first = block == 0 and place == 0
                # The first piece of a file still has the format's name, unless something else comes first.
                begins = text.removeprefix(MAGIC) if first and text.startswith(MAGIC) else b"" if first else text
                found = _parse(begins) if "size" in fields or "payload" in fields else {}
                rows.append({"path": path, "block": block, "place": place, "span": len(text) + len(BREAK), "value": begins} | found)
                place += len(text) + len(BREAK)
            yield pa.RecordBatch.from_pylist(rows, schema)

    return pieces


def _leaving(links: pa.Table) -> pa.Table:
    """For each link of one part of a file, where the chain that begins with it leaves that part."""
    rows, leaves = sorted(links.to_pylist(), key=lambda row: -row["at"]), {}
    for row in rows:
        leaves[row["at"]] = row["next"] = leaves.get(row["next"], row["next"])
    return pa.Table.from_pylist(rows, links.schema)


def _followed(links: pa.Table, entries: pa.Table) -> pa.Table:
    """The places of one part of a file that the chains from its entries reach."""
    following, reached = dict(zip(links.column("at").to_pylist(), links.column("next").to_pylist(), strict=True)), {}
    for at in entries.column("at").to_pylist():
        while at in following and at not in reached:
            reached[at] = links.column("path")[0].as_py()
            at = following[at]
    return pa.table({"path": pa.array(reached.values(), pa.string()), "at": pa.array(reached, pa.int64())})


def _reached(links: DataFrame) -> DataFrame:
    """The places (``path``, ``at``) that links (``path``, ``at``, ``next``) reach from the start of each file.

    After each round twice as many links are known to follow each other.
    """
    places = links.select("path", "at")
    reached, known = checkpointed(places.where("at = 0")), -1
    while (now := reached.count()) != known:
        known = now
        ahead = links.join(reached, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = checkpointed(reached.union(ahead.join(places, ["path", "at"], "left_semi")))
        further = links.select("path", F.col("at").alias("next"), F.col("next").alias("last"))
        links = checkpointed(links.join(further, ["path", "next"]).select("path", "at", F.col("last").alias("next")))
    return reached


def _true_records(links: DataFrame) -> DataFrame:
    """The places (``path``, ``at``) of records, given where each candidate's successor would be (``next``)."""
    leaving = checkpointed(links.groupBy("path", "block").applyInArrow(_leaving, "path string, block bigint, at bigint, next bigint"))
    entered = leaving.select("path", F.col("next").alias("at")).union(leaving.where("at = 0").select("path", "at")).distinct()
    entries = leaving.join(_reached(checkpointed(leaving.join(entered, ["path", "at"]).select("path", "at", "next"))), ["path", "at"], "left_semi")
    return checkpointed(links.groupBy("path", "block").cogroup(entries.groupBy("path", "block")).applyInArrow(_followed, "path string, at bigint"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records put together from their pieces."""
    schema = pa.schema(HEADER | {"payload": pa.binary()})
    for batch in batches:
        for pieces in batch.column("pieces"):
            yield pa.RecordBatch.from_pylist([_parse(BREAK.join(p["value"] for p in pieces.as_py()))], schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``: type, id, url, payload and its size and SHA-1.

    Only what can be reached from the start of a file, record by record, is a
    record; a payload that holds whole records of its own stays one payload.
    What follows a damaged record is not read.  For records that revisit
    another one, ``payload`` is null, and size and digest are those given for
    the full payload.  Without ``payloads`` that column is left out, and texts
    do not pass between tasks.
    """
    source = spark.read.option("lineSep", BREAK.decode()).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    pieces = checkpointed(source.mapInArrow(_pieces(PIECE), _ddl(PIECE)))
    parts = pieces.groupBy("path", "block").agg(F.sum("span").alias("length"))
    before = F.sum("length").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("path", "block", F.coalesce(before, F.lit(0)).alias("start"))
    # A piece's record begins with the format's name, which the line break before it has taken along.
    at = F.greatest(F.col("start") + F.col("place") - len(MAGIC), F.lit(0))
    pieces = checkpointed(pieces.join(parts, ["path", "block"]).withColumn("at", at).drop("start", "span"))
    links = pieces.where("size is not null").select("path", "block", "at", (F.col("at") + F.col("size")).alias("next"))
    reached = _true_records(links)

    records = pieces.join(reached, ["path", "at"], "left_semi")
    wanted = [*HEADER, *(["payload"] if payloads else [])]
    whole = records.where("whole")
    if payloads:
        fields = PLACE | {"payload": pa.binary()}
        whole = whole.join(source.mapInArrow(_pieces(fields), _ddl(fields)), [*PLACE])
    whole, split = whole.select(*wanted), records.where("not whole")
    if split.isEmpty():
        return whole
    spread = pieces.join(split.select("path").distinct(), "path", "left_semi").join(
        records.select("path", "at", "whole", F.col("at").alias("record")).withColumnRenamed("whole", "alone"), ["path", "at"], "left")
    latest = Window.partitionBy("path").orderBy("at")
    owned = spread.select(*PLACE, "at", *(F.last(c, ignorenulls=True).over(latest).alias(c) for c in ("record", "alone"))).where("not alone")
    fields = PLACE | {"value": pa.binary()}
    texts = source.mapInArrow(_pieces(fields), _ddl(fields)).join(owned, [*PLACE])
    groups = texts.groupBy("path", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("pieces"))
    return whole.union(groups.select("pieces").mapInArrow(_joined, _ddl(HEADER | {"payload": pa.binary()})).select(*wanted))


def page_key(urn: str) -> Column:
    """The page's id, as text, from the name that ``write_archives`` gave its record."""
    return F.nullif(F.url_decode(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1)), F.lit(""))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives in the shared folder and tells what the archives say of each."""
    pages, archives = table(spark, folder, "pages"), f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, archives, payloads=False).select(
        page_key("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_key("refers_to").cast(kind).alias("refers_to"))
