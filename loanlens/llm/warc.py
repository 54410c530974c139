"""Content-addressed web archive: every payload stored once, every WARC record kept exactly.

An archive folder holds two tables. ``payloads`` has each distinct payload under its
SHA-256 digest. ``records`` has, per page, the exact head of its WARC record (the WARC
and HTTP headers) and the digest of its payload. Joining the two rebuilds the records
byte for byte. Of pages with equal payloads one is a ``response``, the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanlens.operators.joins import skew_safe_join
from loanlens.session import new_work_dir

_NEWLINE = "\r\n"
#: What ends every record.
_END = _NEWLINE * 2
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of numbers in base 32, and the letters that stand for them in digests.
_DIGITS, _LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(payload)  # 40 hex digits; 5 of them are 4 digits of base 32
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _LETTERS)


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def _header(lines: list[tuple[str, Column]]) -> Column:
    """Header lines, without those whose value is null, and the empty line after them."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_NEWLINE)), F.lit(""))
                      for name, value in lines], F.lit(_NEWLINE))


def _head(at: Column) -> Column:
    """WARC and HTTP headers of the records that the rows describe."""
    first, size = F.col("first"), F.col("size")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_NEWLINE}"), _header([
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", size.cast("string"))]))
    # A line break can't stand in a header; in an address it is written as its code.
    target = F.replace(F.replace(F.col("uri"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.octet_length(http) + F.when(first, size).otherwise(0)
    return F.concat(F.lit(f"WARC/1.1{_NEWLINE}"), _header([
        ("WARC-Type", F.when(first, "response").otherwise("revisit")),
        ("WARC-Record-ID", _record_id(F.col("key"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(~first, _record_id(F.col("response")))),
        ("WARC-Profile", F.when(~first, F.lit(_REVISIT))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length.cast("string"))]), http)


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                  least_bytes: int = 0, at: Column | None = None) -> None:
    """Archive every page in a new folder: one record each, equal payloads stored once.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest key
    is the response (null keys count as smallest; of equal keys any one), the others
    revisit it; pages with smaller payloads are all responses. A null payload is an empty
    one, a null address is left out of the header. ``key`` is a whole number, ``at`` the
    time of capture, by default now.
    """
    content = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{uri}`").cast("string").alias("uri"),
                        content.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    rows.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    # Stored with a number for each row, so that one of several equal pages can be told apart.
    listed = new_work_dir(pages.sparkSession, "pages")
    rows.select("key", "uri", "digest", payload_digest(F.col("payload")).alias("sha1"),
                F.octet_length("payload").alias("size"), F.monotonically_increasing_id().alias("row")
                ).write.parquet(listed)
    listed = pages.sparkSession.read.parquet(listed)
    responses = listed.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("last"))
    marked = skew_safe_join(listed, responses, "digest").withColumn("response", F.col("last.key")).withColumn(
        "first", (F.col("row") == F.col("last.row")) | (F.col("size") < least_bytes))
    marked.select("key", _head(F.current_timestamp() if at is None else at).alias("head"), "digest") \
        .write.parquet(f"{folder}/records")


def header_value(name: str) -> Column:
    """A WARC header of the records in column ``head``; null where a record lacks it."""
    lines = F.split(F.substring_index("head", _END, 1), _NEWLINE)
    found = F.filter(lines, lambda line: F.startswith(line, F.lit(f"{name}: ")))
    return F.substring(F.get(found, F.lit(0)), len(name) + 3, 1 << 30)


def record_key(value: Column) -> Column:
    """The key of the page that a record id names."""
    return F.regexp_extract(value, "<urn:x-page:(.*)>", 1).try_cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: key, head, payload, intact.

    Revisit records come with the payload that they refer to. ``intact`` tells whether
    the stored payload still has the digest it was stored under; where a payload is
    missing it is false and the payload null.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    checked = payloads.withColumn("intact", F.unhex(F.sha2("payload", 256)) == F.col("digest"))
    return skew_safe_join(spark.read.parquet(f"{folder}/records"), checked, "digest", "left").select(
        "key", "head", "payload", F.coalesce("intact", F.lit(False)).alias("intact"))


def record_bytes() -> Column:
    """The whole WARC record of a row that ``read_archive`` gave, as it stands in a WARC file."""
    body = F.when(header_value("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.col("head").cast("binary"), body, F.lit(_END).cast("binary"))


def write_warc_files(spark: SparkSession, folder: str, path: str) -> None:
    """The records of an archive as compressed WARC files, for tools that read those."""
    record = record_bytes()
    (read_archive(spark, folder)
     .select(F.substring(record, F.lit(1), F.octet_length(record) - len(_END)).cast("string"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))
