"""Web archives (WARC 1.1) in which every payload is stored once.

Equal payloads are found by their digest: only the headers of the records are shuffled.  The first
capture of a payload keeps it as a ``response`` record; the others become ``revisit`` records that
refer to it and hold no payload.  Reading joins them to their originals again.

Archives are written and read with Spark's text format, so that failed tasks leave nothing behind and
no file is held whole in memory.  Every record starts with a line that
names its archive by a random id.  Text captured before the archive was written cannot hold that line,
so it separates records whatever the payloads contain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_corpus_table, saved, whole_text
from tallyflow.session import new_run_dir

END_OF_LINE = "\r\n"
END_OF_RECORD = "\r\n\r\n"
VERSION = "WARC/1.1"
ARCHIVE_FIELD = "WARC-Warcinfo-ID: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: A digest that makes up more than one in so many records is joined without a shuffle.
HOT_SHARE = 1000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it: four times 40 bits give eight digits each."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def join_frequent(rows: DataFrame, table: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Left join of ``rows`` to ``table`` (unique by ``key``, with the number of its ``uses``).

    Keys used by more than one row in ``HOT_SHARE`` are fewer than ``HOT_SHARE``, so they are
    broadcast; their rows stay where they are, and none of them lands in one task with the others.
    """
    hot = table.where(F.col("uses") > n_rows / HOT_SHARE)
    values = [name for name in table.columns if name != key]
    found = F.struct(*values)
    near = rows.join(F.broadcast(hot.select(F.col(key).alias("hot_key"), found.alias("hot"))), F.col(key) == F.col("hot_key"), "left")
    # Rows that have found theirs, or have no key, get a key of their own, which spreads them.
    spread = F.when(F.col("hot_key").isNull() & F.col(key).isNotNull(), F.concat(F.lit("="), key)).otherwise(
        F.concat(F.lit("#"), F.col("capture_id").cast("string")))
    joined = (near.withColumn("cold_key", spread)
              .join(table.select(F.concat(F.lit("="), key).alias("cold_key"), found.alias("cold")), "cold_key", "left"))
    return joined.select(*rows.columns, *[F.coalesce(f"hot.{v}", f"cold.{v}").alias(v) for v in values])


def resolve_copies(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which captures keep their payload: adds ``record_type`` and ``refers_to``.

    ``captures`` has ``capture_id``, ``payload_bytes`` and ``payload_digest``.  Of equal payloads of at
    least ``least_bytes`` bytes, the one with the smallest id stays a response.
    """
    shared = captures.where(F.col("payload_bytes") >= least_bytes)
    first = (shared.groupBy("payload_digest").agg(F.min("capture_id").alias("first_id"), F.count(F.lit(1)).alias("uses"))
             .where(F.col("uses") > 1))
    joined = join_frequent(captures, first, "payload_digest", captures.count())
    copy = (F.col("payload_bytes") >= least_bytes) & (F.col("first_id") < F.col("capture_id"))
    return joined.select(*captures.columns, F.when(copy, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
                         F.when(copy, F.col("first_id")).alias("refers_to"))


def record_text(archive: str) -> Column:
    """A record with fresh headers and without its end; null fields are left out."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END_OF_LINE}Content-Type: text/html; charset=utf-8{END_OF_LINE}Content-Length: "),
                    F.col("payload_bytes"), F.lit(END_OF_RECORD))
    # A revisit repeats the HTTP headers of its capture and leaves the payload out.
    size = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.octet_length("payload"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.lit(VERSION), F.lit(ARCHIVE_FIELD + archive),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), "capture_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                     "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.lit("WARC-Profile: " + SAME_PAYLOAD)),
        F.concat(F.lit("WARC-Refers-To: <urn:capture:"), "refers_to", F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), size),
    ]
    return F.concat(F.concat_ws(END_OF_LINE, *fields), F.lit(END_OF_RECORD), http,
                    F.when(revisit, F.lit("")).otherwise(F.col("payload")))


def write_archive(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``capture_id``, ``url``, ``payload``, its size and digest, ``record_type``, ``refers_to`` to a new folder.

    Each task compresses its file as a whole; with ``compression="none"`` files can also be split for reading.
    """
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    records.select(record_text(archive).alias("value")).write.option("lineSep", END_OF_RECORD).text(path, compression=compression)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive that ``write_archive`` wrote; revisits have a null ``payload``."""
    named = spark.read.option("lineSep", END_OF_LINE).text(path).where(F.col("value").startswith(ARCHIVE_FIELD)).first()
    # The separator must not overlap with the end of a record, which Spark's reader cannot tell apart
    # where its buffer ends.  What comes before the first record of a file is empty.
    start = VERSION + END_OF_LINE + (named.value if named else ARCHIVE_FIELD) + END_OF_LINE
    text = spark.read.option("lineSep", start).text(path).where(F.col("value") != "")
    header = F.concat(F.lit("\n"), F.substring_index("value", END_OF_RECORD, 1), F.lit("\r"))

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(header, rf"\n{pattern}\r", 1), F.lit(""))

    body = F.substr("value", F.length(F.substring_index("value", END_OF_RECORD, 2)) + 2 * len(END_OF_LINE) + 1)
    http_size = F.length(F.substring_index(F.substring_index("value", END_OF_RECORD, 2), END_OF_RECORD, -1)) + len(END_OF_RECORD)
    size = field("Content-Length: (\\d+)").cast("int") - http_size
    payload = F.substring(body.cast("binary"), F.lit(1), size).cast("string")
    kind = field("WARC-Type: (\\w+)")
    return text.select(
        field("WARC-Record-ID: <urn:capture:(-?\\d+)>").cast("long").alias("capture_id"),
        field("WARC-Target-URI: ([^\\r]*)").alias("url"), kind.alias("record_type"),
        field("WARC-Refers-To: <urn:capture:(-?\\d+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest: sha1:(\\w+)").alias("payload_digest"),
        F.when(kind != "revisit", payload).alias("payload"))


def original_payloads(records: DataFrame) -> DataFrame:
    """Give every record the digest and size of its full payload, revisits those of their original."""
    own = payload_digest(F.col("payload"))

    def name(capture: str, digest: Column) -> Column:
        # The digest tells apart records that share an id.
        return F.concat(F.col(capture).cast("string"), F.lit(" "), digest)

    slim = saved(records.select("capture_id", "url", "record_type", "refers_to", own.alias("own_digest"),
                                F.octet_length("payload").cast("long").alias("own_bytes"),
                                name("refers_to", F.col("payload_digest")).alias("original_name")), "archive_headers")
    uses = slim.where(F.col("original_name").isNotNull()).groupBy("original_name").agg(F.count(F.lit(1)).alias("uses"))
    originals = (slim.where(F.col("record_type") == "response")
                 .groupBy(name("capture_id", F.col("own_digest")).alias("original_name"))
                 .agg(F.min(F.struct("own_digest", "own_bytes")).alias("original"))
                 .join(uses, "original_name"))
    return join_frequent(slim, originals, "original_name", slim.count()).select(
        "capture_id", "url", F.coalesce("own_bytes", "original.own_bytes").alias("payload_bytes"),
        F.coalesce("own_digest", "original.own_digest").alias("payload_digest"), "record_type", "refers_to")


def captures_of(pages: DataFrame) -> DataFrame:
    """Pages as captures: a null ``html`` is an empty payload."""
    payload = whole_text(F.col("html"))
    return pages.select(F.col("page_id").alias("capture_id"), "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), payload_digest(payload).alias("payload_digest"))


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write pages (``page_id``, ``url``, ``html``) to a new archive that stores equal payloads once.

    Repeated and null ids are kept as records of their own (a null one is never referred to); a null
    url is left out of the headers, and line breaks in urls are percent-encoded; an empty table gives an archive without records.  Each page is written whole, and other columns are not read.
    """
    captures = captures_of(pages)
    headers = saved(captures.select("capture_id", "payload_bytes", "payload_digest"), "capture_headers")
    kinds = resolve_copies(headers, least_bytes)
    # A page whose id repeats with another payload is told apart by its digest.
    kinds = kinds.select(F.col("capture_id").alias("kind_id"), F.col("payload_digest").alias("kind_digest"),
                         "record_type", "refers_to").distinct()
    same = F.col("capture_id").eqNullSafe(F.col("kind_id")) & (F.col("payload_digest") == F.col("kind_digest"))
    write_archive(captures.join(kinds, same), path, compression)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and list its records with their full payloads' digests."""
    path = new_run_dir(spark, "page_archive")
    archive_pages(read_corpus_table(spark, folder, "pages"), path)
    return original_payloads(read_archive(spark, path)).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
