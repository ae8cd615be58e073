import gzip
import io
import random
from datetime import datetime, timedelta, timezone
from hashlib import sha256

import pyarrow as pa
import pytest

from kerbpin.llm.capture_index import SORT_KEYS, index_captures, merge_sorted, url_key
from kerbpin.llm.jobs import archive_pages
from kerbpin.llm.warc import read_archives, write_archives
from kerbpin.llm.warc_records import iter_gzip_members, parse_record
from kerbpin.settings import configured
from tests.llm.corpus import generate_prose, with_clashing_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows

PAGE_SCHEMA = pa.struct(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "at": pa.timestamp("us", "UTC"),
    }
)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, PAGE_SCHEMA)))
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, settings):
    # The last two cases deliberately inject WARC syntax to catch escaping and record framing bugs in the writer.
    cases = [
        (9, "http://a.example/9", "é" * 50, "revisit", 2),
        *[(2, "http://a.example/2", "é" * 50, "response", None)] * 2,
        (None, None, "é" * 50, "revisit", 2),
        *((page_id, "", "x" * 99, "response", None) for page_id in (3, 4)),
        *(
            (page_id, "http://a.example/", html, "response", None)
            for page_id, html in ((5, None), (6, ""))
        ),
        (None, "http://b.example/", generate_prose(0, 50_000), "response", None),
        (7, "http://b.example/é x\r\nWARC-Type: revisit", "plain", "response", None),
        (
            8,
            "http://b.example/8",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
            "response",
            None,
        ),
    ]
    make_pages_df(spark, [(*case[:3], None) for case in cases]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with configured(spark, settings):
        result = archive_pages(
            spark, str(tmp_path), str(tmp_path / "web archive")
        ).collect()
    payloads = [(case[2] or "").encode() for case in cases]
    expected = [
        (case[0], len(data), sha256(data).hexdigest(), *case[3:])
        for case, data in zip(cases, payloads, strict=True)
    ]
    assert_same_rows([row[:5] for row in result], expected)

    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "web archive").glob("*.warc.gz")
    )
    assert warc_bytes.startswith(b"WARC/1.1\r\n")
    assert warc_bytes.count(("é" * 50).encode()) == 2


def test_capture_index_is_sorted_and_has_valid_record_offsets(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2025, 3, 9, tzinfo=timezone.utc)
    urls = ["http://hot.example/"] * 20 + [
        f"https://www.site{number}.example/" for number in range(30)
    ]
    rows = [
        (i, rng.choice(urls), f"page {i}", start + timedelta(hours=rng.randint(0, 50)))
        for i in range(300)
    ]
    write_archives(
        make_pages_df(spark, rows),
        str(tmp_path),
        captured_at="at",
        archive_bytes=10_000,
    )
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"unfinished")

    index = index_captures(read_archives(spark, str(tmp_path)), range_rows=50).collect()
    keys = [tuple(row[name] for name in SORT_KEYS) for row in index]
    assert keys == sorted(keys)
    assert len({row.archive for row in index}) > 5
    assert_same_rows(
        [row[:3] for row in index],
        [(*row[:2], f"{row[3]:%Y-%m-%dT%H:%M:%SZ}") for row in rows],
    )
    for row in index:
        member = (tmp_path / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert (
            parse_record(gzip.decompress(member))["payload"]
            == f"page {row.page_id}".encode()
        )

    with pytest.raises(EOFError):
        list(iter_gzip_members(io.BytesIO(member[:-3])))
    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip.decompress(member).replace(b"page ", b"rage "))
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), str(tmp_path))


def test_url_key_canonicalizes_urls(spark):
    keys = {
        "https://www.Example.org/a?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@example.org:80": "org,example)/",
        "http://blog.example.org:8080/": "org,example,blog):8080/",
        "": ")/",
    }
    assert (
        dict(
            spark.createDataFrame(pa.table({"url": list(keys)}))
            .select("url", url_key("url"))
            .collect()
        )
        == keys
    )


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_any_number_of_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(rng.choices(range(20), k=rng.randint(0, 15))) for _ in range(n_runs)]
    assert list(merge_sorted(runs)) == sorted(sum(runs, []))


def test_empty_input_returns_empty_index(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert index_captures(read_archives(spark, str(tmp_path))).collect() == []
