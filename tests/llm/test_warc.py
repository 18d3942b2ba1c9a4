import gzip
from collections import Counter
from pathlib import Path

import pytest

from rosterlake.llm.__main__ import main
from rosterlake.llm.queries import archived_pages
from rosterlake.llm.reference_sql import ARCHIVED_PAGES_SQL
from rosterlake.llm.warc_reader import read_warc
from rosterlake.llm.warc_writer import write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    random_text,
    with_clashes,
    write_corpus,
)
from tests.support import assert_results_equal, frame, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block: bytes, compressed: bool) -> bytes:
    """Build a WARC record as a third-party tool would. Gzip level 0 stores the bytes verbatim."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nContent-Length:%d\r\n\r\n"
    record = header % len(block) + block + b"\r\n\r\n"
    return gzip.compress(record, compresslevel=0) if compressed else record


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        archived_pages(spark, sample_dir),
        run_corpus_sql(sample_dir, ARCHIVED_PAGES_SQL),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["hot"] * 200,
        random_text(1, 200_000),
    ]
    corpus = write_corpus(
        tmp_path, pages=[(100 - n, None, text) for n, text in enumerate(texts)]
    )
    assert_results_equal(
        archived_pages(spark, corpus), run_corpus_sql(corpus, ARCHIVED_PAGES_SQL)
    )


def test_writer_handles_ties_null_ids_small_payloads_and_unsafe_urls(spark, tmp_path):
    # The first URL is a synthetic header injection attempt.
    rows = [
        (1, "http://a/ b\r\nPage-ID: 9", "long enough"),
        (None, "http://n", "long enough"),
    ]
    rows += [rows[0], (2, "http://c", "tiny"), (3, None, "tiny")]
    pages_df = with_clashes(frame(spark, PAGE_SCHEMA, rows))
    files_df = write_warc(
        pages_df, str(tmp_path / "new folder"), min_revisit_bytes=5, compressed=False
    )
    assert sum(row.records for row in files_df.collect()) == 5
    records = read_warc(spark, str(tmp_path / "new folder")).collect()
    actual = [
        (row.fields.get("page-id"), row.url, row.record_type, row.payload)
        for row in records
    ]
    assert Counter(actual) == {
        ("1", "http://a/%20b%0D%0APage-ID:%209", "response", b"long enough"): 2,
        (None, "http://n", "revisit", None): 1,
        ("2", "http://c", "response", b"tiny"): 1,
        ("3", "about:blank", "response", b"tiny"): 1,
    }
    headers_by_page = {row.fields.get("page-id"): row.fields for row in records}
    assert (
        headers_by_page[None]["warc-refers-to"]
        == headers_by_page["1"]["warc-record-id"]
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "new folder"))


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, split_bytes):
    expected = []
    for name, compressed in [("a.warc", False), ("b.warc.gz", True)]:
        nested = b"".join(
            make_warc_record(b"decoy %d" % i, compressed) for i in range(12)
        )
        # Drop the terminator so the last nested record ends exactly where the next record starts.
        blocks = [
            b"",
            nested,
            b"x" * 500,
            b"text" + nested[:-4],
            b"WARC/1.1\r\n\x1f\x8b\x08",
            b"end",
        ]
        (tmp_path / name).write_bytes(
            b"".join(make_warc_record(block, compressed) for block in blocks)
        )
        expected += [("resource", "two lines", block) for block in blocks]
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    assert collect_sorted_rows(
        records_df.select("record_type", "fields.note", "payload")
    ) == sorted(expected)


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_reports_corruption_at_first_invalid_record_offset(
    spark, tmp_path, split_bytes
):
    # These archives are corrupted on purpose.
    plain_record = make_warc_record(b"kept", False)
    gzip_record = make_warc_record(b"kept", True)
    (tmp_path / "cut.warc").write_bytes(plain_record * 2 + plain_record[:-9])
    (tmp_path / "gap.warc.gz").write_bytes(gzip_record + b"junk" + gzip_record)
    (tmp_path / "junk.warc").write_bytes(b"junk" + plain_record)
    (tmp_path / "empty.warc").write_bytes(b"")
    records = read_warc(spark, str(tmp_path), split_bytes).collect()
    assert sorted(
        (Path(row.path).name, row.offset, row.record_type) for row in records
    ) == [
        ("cut.warc", 0, "resource"),
        ("cut.warc", len(plain_record), "resource"),
        ("cut.warc", 2 * len(plain_record), "damaged"),
        ("gap.warc.gz", 0, "resource"),
        ("gap.warc.gz", len(gzip_record), "damaged"),
        ("junk.warc", 0, "damaged"),
    ]


def test_cli_writes_archives_and_parquet_listing(spark, tmp_path):
    corpus = write_corpus(tmp_path, pages=[(1, "http://a", "<p>text")])
    main(["archived_pages", corpus, str(tmp_path / "out")])
    [archive] = (tmp_path / "out" / "files").glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).endswith(b"\r\n\r\n<p>text\r\n\r\n")
    assert spark.read.parquet(str(tmp_path / "out" / "rows")).count() == 1
