"""Write web pages to WARC archives, deduplicating identical payloads."""

import re
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.warc_format import base32, format_record, sha1_base32
from rosterlake.llm.workers import Batches, map_batches, writing
from rosterlake.operators.joins import Lookup
from rosterlake.sources.files import FileStore
from rosterlake.sources.scratch import materialize

# WARC extension headers for a record's page id and, in revisits, the original page's id.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
) -> DataFrame:
    """Write one record per page into a new folder, and return each file's `path` and `records`.

    Among pages that share a payload of at least `min_revisit_bytes`, the first by `page_id` and
    `url` (null ids last) is written as a response, and the rest as revisits of it. Rows tied for
    first are also responses. A null `html` becomes an empty payload and a null `url` becomes
    `about:blank`. Spaces and control characters in URLs are percent-encoded. Other columns are
    ignored.

    Each task streams one file and publishes it atomically. Empty input produces no files.
    """
    store = FileStore(pages.sparkSession, folder)
    if store.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    store.make_folder(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_file, folder=store.qualified(folder), date=date, compressed=compressed
    )
    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
    return materialize(map_batches(deduplicated, write, "path string, records bigint"))


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Set `original` and null out the payload for each page to be written as a revisit."""
    payload = F.coalesce(pages["html"].cast("string"), F.lit("")).cast("binary")
    payloads = pages.select(
        pages["page_id"].cast("bigint"),
        pages["url"].cast("string"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
        F.unhex(F.sha2(payload, 256)).alias("identity"),
    )
    page_key = F.struct(F.isnull("page_id").alias("nameless"), "page_id", "url")
    duplicates = (
        payloads.groupBy("identity")
        .agg(F.min(page_key).alias("first"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    joined = Lookup(duplicates, ["identity"], weight="pages").join(payloads)
    is_revisit = (
        (F.col("first") != page_key) & (F.col("size") >= min_revisit_bytes)
    ).eqNullSafe(True)
    return joined.select(
        "page_id",
        "url",
        "size",
        "sha1",
        F.when(is_revisit, F.col("first")).alias("original"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _write_file(batches: Batches, folder: str, date: str, compressed: bool) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    path = (
        f"{folder}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compressed}"
    )
    num_records = 0
    with writing(path) as file:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                file.write(format_record(*_build_record(page, date), compressed))
            num_records += batch.num_rows
    yield pa.record_batch({"path": [path], "records": [num_records]})


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    digest = base32(page["sha1"])
    original = page["original"]
    block = _HTTP_HEAD % page["size"] + (page["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    return {name: value for name, value in fields.items() if value is not None}, block


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id so a revisit can reference a record written by another task."""
    capture_key = f"{page['page_id']} {digest} {date} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, capture_key).urn}>"


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")
