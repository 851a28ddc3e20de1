"""Write pages as WARC archives and read the archives back.

Equal payloads are stored once: the page with the largest page_id keeps a
response record, the others get revisit records that refer to it. Archives are
written by Spark's text writer and are plain, uncompressed WARC 1.1 files.

Reading splits a file at every place where the words that begin a record occur,
so several tasks can share one file. Such words may also stand inside a payload.
Each candidate names the offset where its successor must begin; pointer jumping
from the start of the file keeps the records on that chain, and the pieces in
between are joined to the payload that they were cut from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.paths import fresh_output_dir, materialize

MAGIC = "WARC/1.1\r\n"
HTTP_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text or binary column."""
    digest = F.sha1(payload.cast("binary"))
    parts = [
        F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)
    ]
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(pages: DataFrame, path: str, date: str, min_shared_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    A null html is an empty payload. Payloads of at least ``min_shared_bytes``
    bytes are stored once; rows that repeat the largest page_id are all
    responses. A page without id never keeps the response that others refer to
    unless no page with the same payload has one.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", base32_sha1(F.col("html")))
    shared = (
        rows.where(F.octet_length("html") >= min_shared_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .select(F.col("digest").alias("shared_digest"), "original")
    )
    # stored first, so that Spark knows its size and can split a payload that very many pages share
    shared = materialize(shared, "shared-payloads")
    joined = rows.join(shared, rows.digest == shared.shared_digest, "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(HTTP_END),
    )
    stored = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        F.when(revisit, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        _header("WARC-Record-ID", _page_uri(F.col("page_id"))),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                _header("WARC-Refers-To", _page_uri(F.col("original"))),
                _header("WARC-Profile", F.lit(_REVISIT_PROFILE)),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(stored).cast("string")),
        F.lit("\r\n"),
        stored,
        F.lit("\r\n\r"),  # the writer ends each record with the last line feed
    )
    joined.select(record.alias("value")).write.text(path)


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _field(headers: Column, name: str) -> Column:
    """A header's value, null if it is missing."""
    found = F.regexp_extract(headers, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: headers (text) and block (binary).

    Bytes outside the chain of records, such as those after a damaged record,
    are not returned.
    """
    pieces = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.monotonically_increasing_id().alias("piece"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            "value",
        )
    )
    headers = F.substring_index("value", HTTP_END, 1)
    content = F.try_to_number(_field(headers, "Content-Length"), F.lit("9" * 18)).cast("long")
    candidates = pieces.select(
        "file",
        "block_start",
        "piece",
        F.octet_length("value").cast("long").alias("n_bytes"),
        (F.octet_length(headers) + 2 * len(HTTP_END) + content).alias("record_bytes"),
    )
    cut = materialize(
        candidates.groupBy("file").applyInPandas(_pieces_of_cut_records, "cut_piece long, owner long"),
        "cut-records",
    )
    marked = pieces.select("piece", "value").join(cut, F.col("piece") == F.col("cut_piece"), "left")
    whole = marked.where("cut_piece is null").select("value")
    joined = (
        marked.where("owner is not null")
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "value"))).alias("parts"))
        .select(F.array_join("parts.value", MAGIC).alias("value"))
    )
    parsed = whole.unionByName(joined).select(headers.alias("headers"), F.col("value").cast("binary"))
    return parsed.select(
        "headers",
        F.expr(
            "substring(value, octet_length(headers) + 5,"
            r" cast(regexp_extract(headers, '(?i)\r\nContent-Length:[ \t]*([0-9]+)', 1) as int))"
        ).alias("block"),
    )


def _pieces_of_cut_records(file: pd.DataFrame) -> pd.DataFrame:
    """Pieces that aren't one whole record, with the first piece of the record that each belongs to.

    One row of a few numbers comes in for each candidate of one archive file.
    """
    file = file.sort_values(["block_start", "piece"], ignore_index=True)
    lengths = file.n_bytes.to_numpy() + len(MAGIC)
    starts = np.cumsum(lengths) - lengths
    n = len(file)
    successor = np.where(file.record_bytes.isna(), -1, starts + file.record_bytes.fillna(0) + len(MAGIC))
    at = np.minimum(np.searchsorted(starts, successor), n - 1)
    jump = np.where(starts[at] == successor, at, np.arange(n))
    reached = starts == len(MAGIC)  # the record that begins the file
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    parts = np.bincount(owner + 1, minlength=n + 1)[owner + 1]
    odd = (owner < 0) | (parts > 1)
    pieces = file.piece.to_numpy()
    owners = pd.array(np.where(owner < 0, 0, pieces[owner]), dtype="Int64")
    owners[owner < 0] = pd.NA
    return pd.DataFrame({"cut_piece": pieces[odd], "owner": owners[odd]})


def page_records(records: DataFrame) -> DataFrame:
    """What the records of :func:`write_archives` say about their pages.

    Size and digest of a response are taken from the payload itself, those of a
    revisit from its headers.
    """
    headers, page = F.col("headers"), r"^<urn:page:(-?[0-9]+)>$"

    def page_id(name: str) -> Column:
        found = F.regexp_extract(_field(headers, name), page, 1)
        return F.when(found != "", found).cast("long")

    # the first line break pair ends the HTTP headers, which are ASCII text
    http = F.substring_index(F.col("block").cast("string"), HTTP_END, 1)
    payload = F.expr("substring(block, octet_length(http) + 5)")
    response = F.col("record_type") == "response"
    return records.select(
        page_id("WARC-Record-ID").alias("page_id"),
        _field(headers, "WARC-Type").alias("record_type"),
        page_id("WARC-Refers-To").alias("refers_to"),
        F.substring_index(_field(headers, "WARC-Payload-Digest"), ":", -1).alias("named_digest"),
        http.alias("http"),
        "block",
    ).select(
        "page_id",
        F.when(response, F.octet_length(payload))
        .otherwise(_field(F.col("http"), "Content-Length"))
        .cast("long")
        .alias("payload_bytes"),
        F.when(response, base32_sha1(payload)).otherwise(F.col("named_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe each one as read back from the archives."""
    path = fresh_output_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, "1970-01-01T00:00:00Z")
    return page_records(read_archives(spark, path))
