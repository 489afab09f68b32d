"""Metadata and plain-text conversion records derived from WARC response records.

Each response gives two records that refer to it: its source headers and
digests as metadata, and its visible text as a conversion.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.html_text import page_blocks

PARSED = "status int, charset string, http_headers array<struct<name:string,value:string>>, text string"
LINE = "\r\n"
CHUNK_SIZE = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")


def joined_chunks(body: bytes) -> bytes:
    """A chunked body without its chunk sizes. Archives often store it joined already; such a body stays as it is."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        start, length = size.end(), int(size[1], 16)
        parts.append(body[start:start + length])
        at = start + length
        if not length or at >= len(body):  # the last chunk, or a cut-off one
            return b"".join(parts)
        at += 2 if body.startswith(b"\r\n", at) else 1
    return body


def inflated(body: bytes, window: int) -> bytes:
    """The readable start of a compressed body of one or more members."""
    parts = []
    while body:
        stream = zlib.decompressobj(window)
        try:
            parts.append(stream.decompress(body) + stream.flush())
        except zlib.error:
            break
        body = stream.unused_data
    return b"".join(parts)


def decoded_body(body: bytes, headers: list[dict]) -> bytes:
    """The body without its transfer and content encodings; empty if an encoding is unknown."""
    codings = lambda name: [c.strip().lower() for h in headers if h["name"].lower() == name for c in h["value"].split(",")]
    if "chunked" in codings("transfer-encoding"):
        body = joined_chunks(body)
    for coding in reversed(codings("content-encoding")):
        if coding in ("gzip", "x-gzip", "deflate"):
            # Servers send deflate with and without a header; archives may store the body decoded already.
            body = inflated(body, 47) or (inflated(body, -15) if coding == "deflate" else b"") or body
        elif coding not in ("identity", ""):
            return b""
    return body


def parse_response(block: bytes | None) -> tuple[int | None, str, list[dict], str]:
    """Status, charset, headers in their order and visible text of an HTTP response."""
    head, _, body = bytes(block or b"").partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split(LINE)
    status = first.split(" ")[1] if first.startswith("HTTP/") and " " in first else ""
    headers = [{"name": name.strip(), "value": value.strip()} for name, colon, value in (line.partition(":") for line in lines) if colon]
    body = decoded_body(body, headers)
    kind = next((h["value"] for h in headers if h["name"].lower() == "content-type"), "")
    charset = kind.lower().partition("charset=")[2].partition(";")[0].strip(" \"'") or "utf-8"
    try:
        page = body.decode(charset, "replace")
    except LookupError:  # a charset that does not exist
        page = body.decode("utf-8", "replace")
    text = "\n".join(t for t, _ in page_blocks(page)) if "html" in kind.lower() else page
    return int(status) if status.isdigit() else None, charset, headers, text


def record_id(source: Column, kind: str) -> Column:
    """An identifier that every run derives anew from the source record's."""
    h = F.md5(F.concat_ws(" ", source, F.lit(kind)))
    parts = [F.substring(h, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def build_derivatives(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record per row of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (as written in the
    record), ``payload_digest`` and ``block``, the HTTP response as bytes. A
    record has ``record_id``, ``type``, ``refers_to``, ``target_uri``, ``date``,
    ``content_type``, ``source_digest``, ``block_digest``, ``content_length``
    (bytes), ``block`` and ``header``, its WARC header lines. Chunked bodies are
    joined and gzip and deflate undone; a body in another encoding gives an empty
    text. A null or broken response gives records with an empty status and text. Repeated responses
    give repeated records; other columns are left out.
    """

    @F.pandas_udf(PARSED)
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            yield pd.DataFrame([parse_response(b) for b in blocks], columns=["status", "charset", "http_headers", "text"]).astype({"status": "Int32"})

    fields = F.concat_ws(LINE, F.concat(F.lit("http-status: "), F.coalesce(F.col("parsed.status").cast("string"), F.lit(""))),
                         F.concat(F.lit("charset: "), "parsed.charset"),
                         F.concat(F.lit("source-payload-digest: "), F.coalesce("payload_digest", F.lit(""))),
                         F.transform("parsed.http_headers", lambda h: F.concat(F.lit("http-header-"), h["name"], F.lit(": "), h["value"])))
    record = lambda kind, content_type, block: F.struct(
        record_id(F.col("record_id"), kind).alias("record_id"), F.lit(kind).alias("type"), F.col("record_id").alias("refers_to"),
        "target_uri", "date", F.lit(content_type).alias("content_type"), F.col("payload_digest").alias("source_digest"), block.alias("block"))
    derived = responses.withColumn("parsed", parse("block")).select(F.explode(F.array(
        record("metadata", "application/warc-fields", fields),
        record("conversion", "text/plain; charset=utf-8", F.col("parsed.text")))).alias("r")).select("r.*")
    sized = derived.withColumns({"block_digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
                                 "content_length": F.octet_length("block").cast("long")})
    names = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
             "WARC-Date": "date", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    # concat gives null for a missing value, and concat_ws leaves that line out.
    header = F.concat_ws(LINE, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), F.col(c).cast("string")) for name, c in names.items()])
    return sized.withColumn("header", header)
