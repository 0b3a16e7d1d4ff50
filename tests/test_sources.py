"""Tests for feed download and parsing. The portal, its files and its URLs are synthetic."""

import hashlib
import io
import time
from datetime import date
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridspark.plans.ingest import ingest
from gridspark.sources import download, feed
from tests.rows import build_feed_csv, create_dataframe, responses, values


@pytest.mark.parametrize(
    ("as_of", "days", "months"),
    [
        (date(2024, 1, 2), 2, ["202312", "202401"]),
        (date(2024, 1, 3), 2, ["202401"]),
        (date(2024, 3, 1), 60, ["202401", "202402", "202403"]),
        (date(2024, 3, 1), 0, ["202403"]),
    ],
)
def test_lookback_months(as_of, days, months):
    assert feed.get_lookback_months(as_of, days) == months


def test_rejects_negative_lookback():
    with pytest.raises(ValueError):
        feed.get_lookback_months(date(2024, 1, 1), -1)


def test_maps_fields_by_header_and_preserves_extra_columns(spark):
    body = '\ufeffRRP,NOTE,SETTLEMENTDATE,REGION\r\n5.5,"a, ""b""",2024/1/2 3:4:5, x\r\n\r\nN/A\r\n'
    df = feed.parse_responses(
        feed.with_status(responses(spark, ("NSW1", "202401", 200, body)))
    )
    assert values(
        df, "region", "settlementdate", "rrp", "totaldemand", "extra_columns"
    ) == [
        (" x", "2024/1/2 3:4:5", 5.5, None, [("NOTE", 'a, "b"')]),
        (None, None, None, None, [("NOTE", None)]),
    ]
    assert set(values(df, "region_id", "_ingested_at")) == {
        ("NSW1", "2024-02-01T20:00:00")
    }


def requests(spark, *file_names):
    return create_dataframe(spark, [(name,) for name in file_names], "file_name string")


def test_download_preserves_bytes_and_continues_after_failures(spark, tmp_path):
    portal_dir = tmp_path / "the portal"
    landing_dir = tmp_path / "the landing"
    portal_dir.mkdir()
    contents = {
        "a.csv": b"\xef\xbb\xbfREGION\r\n\xff",
        "empty.csv": b"",
        "plain.gz": b"text",
    }
    for name, content in contents.items():
        (portal_dir / name).write_bytes(content)

    requests_df = requests(spark, "absent.csv", *contents)
    results_df = download.download(
        requests_df, str(portal_dir), str(landing_dir), connections=2
    )
    assert {file.name: file.read_bytes() for file in landing_dir.iterdir()} == contents
    assert set(values(results_df, "file_name", "status", "size_bytes", "sha256")) == {
        ("absent.csv", "unavailable", None, None),
        *(
            (n, "downloaded", len(c), hashlib.sha256(c).hexdigest())
            for n, c in contents.items()
        ),
    }


def test_download_rejects_failed_incomplete_and_timed_out_responses(
    spark, tmp_path, monkeypatch
):
    complete = b"HTTP/1.1 200 OK\r\nContent-Length: 7\r\n\r\ncontent"
    raw_responses = {"partial": complete.replace(b"200", b"206"), "cut": complete[:-2]}

    def fake_urlopen(url, timeout):
        name = url.removeprefix("https://feed.example/files/")
        if name == "gone":
            raise HTTPError(url, 404, "Not Found", None, None)
        if name == "slow":
            time.sleep(2 * timeout)
        sock = SimpleNamespace(
            makefile=lambda mode: io.BytesIO(raw_responses.get(name, complete))
        )
        response = HTTPResponse(sock)
        response.begin()
        return response

    monkeypatch.setattr(download, "urlopen", fake_urlopen)
    requests_df = requests(spark, "good", "gone", "partial", "cut", "slow")
    results_df = download.download(
        requests_df, "https://feed.example/files/", str(tmp_path), 0.5, 1
    )
    assert values(results_df, "file_name", "body", "error") == [
        ("cut", None, "ConnectionError"),
        ("gone", None, "HTTP 404"),
        ("good", "content", None),
        ("partial", None, "HTTP 206"),
        ("slow", None, "TimeoutError"),
    ]
    assert [file.name for file in tmp_path.iterdir()] == ["good"]


def test_read_landing_identifies_feed_files_by_name(spark, tmp_path):
    body = build_feed_csv("SA1", "202401", 5)
    (tmp_path / "PRICE_AND_DEMAND_202401_SA1.csv").write_text(body)
    (tmp_path / "notes.csv").write_text(body)
    landing_df = download.read_landing(spark, str(tmp_path))
    assert values(landing_df, "region_id", "source_month", "body") == [
        ("SA1", "202401", body)
    ]
