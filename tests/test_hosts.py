"""Tests for downloads, using ``file:`` URLs and scripted failures instead of a live server."""

from __future__ import annotations

import hashlib
import io
import os
from dataclasses import dataclass
from http.client import HTTPResponse
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

from ratebook.sources.files import list_files
from ratebook.sources.hosts import RetryPolicy, WebHost, fetch_files
from tests.samples import write_files
from tests.support import create_df, collect_records, tuples

NO_BACKOFF = RetryPolicy(pause_seconds=0)

# Synthetic HTTP responses in wire format.
RAW_HTTP_RESPONSES = {
    "whole": b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nwhole",
    "short": b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nwh",
    "torn": b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nwh\r\n",
    "partial": b"HTTP/1.1 206 Partial Content\r\nContent-Length: 2\r\n\r\nwh",
}


def fetch(
    spark, folder: Path, host, urls: dict[str, str], conflicts=()
) -> dict[str, dict]:
    schema = "kind STRING, file_name STRING, url STRING, remote_name STRING, conflict BOOLEAN"
    requests = create_df(
        spark,
        schema,
        [("k", name, url, name, name in conflicts) for name, url in urls.items()],
    )
    return {
        outcome["file_name"]: outcome
        for outcome in collect_records(fetch_files(requests, str(folder), host))
    }


def get_statuses(outcomes: dict[str, dict]) -> dict[str, str]:
    return {name: outcome["status"] for name, outcome in outcomes.items()}


@dataclass
class ScriptedHost:
    """Fake host that runs the next action listed in a request's URL and records each attempt in ``log``."""

    log: Path
    retries: RetryPolicy = NO_BACKOFF
    connections: int = 3

    def connect(self, requests):
        log_dir = self.log

        def handle_request(request):
            with open(log_dir / request["file_name"], "ab") as attempt_log:
                actions = request["url"].split()
                action = actions[min(attempt_log.tell(), len(actions) - 1)]
                attempt_log.write(b".")
            if action == "crash":
                return type("Fatal", (io.BytesIO,), {"read": lambda *_: os._exit(1)})()
            if action.isdigit():
                raise HTTPError(request["url"], int(action), "scripted", None, None)
            response = HTTPResponse(
                SimpleNamespace(
                    makefile=lambda _: io.BytesIO(RAW_HTTP_RESPONSES[action])
                )
            )
            response.begin()
            return response

        return requests, handle_request


def test_files_are_saved_unchanged_without_overwriting_existing_data(spark, tmp_path):
    remote_dir = write_files(tmp_path / "remote", {"a É.gz": b"new", "empty": b""})
    landing_dir = tmp_path / "landing"
    write_files(
        landing_dir, {"kept": b"earlier", "leftover": b"", "disputed": b"earlier"}
    )
    urls = dict.fromkeys(
        ["a.gz", "kept", "leftover", "disputed", "..", "../outside"],
        f"file://{remote_dir}/a É.gz",
    )
    urls |= {"empty": f"file://{remote_dir}/empty", "dead": f"file://{remote_dir}/dead"}

    outcomes = fetch(
        spark,
        landing_dir,
        WebHost(NO_BACKOFF, schemes=("file",)),
        urls,
        conflicts=["disputed"],
    )

    assert get_statuses(outcomes) == {
        **dict.fromkeys(["a.gz", "kept", "leftover"], "downloaded"),
        **dict.fromkeys(["..", "../outside", "empty", "dead"], "failed"),
        "disputed": "conflict",
    }
    saved_files = {file.name: file.read_bytes() for file in landing_dir.iterdir()}
    assert saved_files == {
        "a.gz": b"new",
        "kept": b"earlier",
        "leftover": b"new",
        "disputed": b"earlier",
    }
    assert (outcomes["a.gz"]["size_bytes"], outcomes["a.gz"]["sha256"]) == (
        3,
        hashlib.sha256(b"new").hexdigest(),
    )
    assert sorted(os.listdir(tmp_path)) == ["landing", "remote"]


def test_published_url_cannot_read_local_files(spark, tmp_path):
    write_files(tmp_path, {"private": b"private"})
    outcomes = fetch(
        spark, tmp_path / "landing", WebHost(), {"a": (tmp_path / "private").as_uri()}
    )
    assert (
        get_statuses(outcomes) == {"a": "failed"} and "https" in outcomes["a"]["error"]
    )


def test_transient_failures_are_retried_up_to_max_attempts(spark, tmp_path):
    log_dir = Path(write_files(tmp_path / "log", {}))
    scripts = {
        "recovers": "503 429 short whole",
        "always-short": "torn partial short",
        "always-down": "500",
        "gone": "404 whole",
    }

    outcomes = fetch(spark, tmp_path / "landing", ScriptedHost(log_dir), scripts)

    assert get_statuses(outcomes) == {
        **dict.fromkeys(scripts, "failed"),
        "recovers": "downloaded",
    }
    attempt_counts = {file.name: file.stat().st_size for file in log_dir.iterdir()}
    assert attempt_counts == {
        "recovers": 4,
        "always-short": 5,
        "always-down": 5,
        "gone": 1,
    }
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "landing").iterdir()
    } == {"recovers": b"whole"}


def test_worker_crash_retries_only_the_interrupted_download(spark, tmp_path):
    log_dir = Path(write_files(tmp_path / "log", {}))
    landing_dir = tmp_path / "landing"
    scripts = {f"file{number}": "whole" for number in range(40)} | {
        "file20": "crash whole"
    }

    outcomes = fetch(spark, landing_dir, ScriptedHost(log_dir), scripts)

    assert get_statuses(outcomes) == dict.fromkeys(scripts, "downloaded")
    assert sum(file.stat().st_size for file in log_dir.iterdir()) == len(scripts) + 1
    assert dict(
        tuples(list_files(spark, str(landing_dir)).select("file_name", "size_bytes"))
    ) == dict.fromkeys(scripts, 5)
