"""Tests for the HTTP source and sink. No ports are opened; all URLs, tokens and responses are fake."""

import http.client
import io
import json
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.fake_web import (
    DropFirstResponseTransport,
    EchoTransport,
    ScriptedTransport,
    StallOnceTransport,
    RecordingTransport,
)
from tests.support import row_multiset, create_df, fetch_sql_rows
from weirline.plans.accounts.queries import http_json_export
from weirline.sinks.http import HttpSink, StubReceiver
from weirline.sources.http import HttpSource
from weirline.sources.tables import read_table
from weirline.web.options import HttpOptions
from weirline.web.transport import NetworkTransport, Request, TransportError


def test_default_options():
    options = HttpOptions.for_source({"url": "feed.invalid"})
    assert (options.method, options.timeout, options.pause, options.polls) == (
        "GET",
        5,
        1,
        None,
    )
    assert HttpOptions.for_sink({"url": "feed.invalid"}).method == "POST"


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({}, "missing or blank options: url"),
        ({"url": " \t"}, "missing or blank options: url"),
        ({"url": "x", "ulr": "x"}, "unknown options: ulr"),
        ({"url": "x", "type": "PUT"}, "type must be"),
        ({"url": "x", "type": " "}, "type must be"),
        ({"url": "x", "format": "csv"}, "format must be"),
        ({"url": "x", "headers": "[1]"}, "headers must be"),
        ({"url": "x", "timeout": "0"}, "timeout must be"),
        ({"url": "x", "timeout": "soon"}, "timeout must be"),
    ],
)
@pytest.mark.parametrize("check", [HttpOptions.for_source, HttpOptions.for_sink])
def test_invalid_options_raise_descriptive_errors(check, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        check(options)


def test_polling_continues_after_failures_and_persists_every_response(spark, folders):
    responses_by_url = {
        "a": [(200, "名"), None, (500, ""), (200, None), (200, "名")],
        "b": [None] * 5,
    }
    options = {"url": "a b", "pause": "0", "polls": "5", "polls_per_batch": "2"}
    responses_df = HttpSource(
        spark, options, ScriptedTransport(responses_by_url)
    ).land_all(folders)
    assert row_multiset(
        responses_df, "url", "poll_no", "status", "body", "error"
    ) == row_multiset(
        (url, poll_no, *(response or (None, None)), None if response else "timed out")
        for url, responses in responses_by_url.items()
        for poll_no, response in enumerate(responses, 1)
    )
    assert responses_df.select("poll_seq").distinct().count() == 10
    assert [
        row.poll_no
        for row in responses_df.filter("url = 'a'").orderBy("poll_seq").collect()
    ] == [1, 2, 3, 4, 5]


def test_post_source_sends_body_and_headers_and_pauses_between_polls(spark, folders):
    options = {
        "url": "a",
        "type": "pOsT",
        "body": "{}",
        "headers": '{"X-Token": "t"}',
        "pause": "0.2",
        "polls": "3",
    }
    rows = (
        HttpSource(spark, options, EchoTransport())
        .land_all(folders)
        .orderBy("poll_no")
        .collect()
    )
    headers = {"Content-Type": "application/json", "X-Token": "t"}
    assert [Request(**json.loads(row.body)) for row in rows] == [
        ("POST", "a", headers, "{}", 5, n) for n in (1, 2, 3)
    ]
    assert all(
        next_row.fetched_at - row.fetched_at >= timedelta(seconds=0.2)
        for row, next_row in pairwise(rows)
    )


def test_source_reads_endpoints_table_into_typed_dataframe(spark, folders, tmp_path):
    endpoints = [
        (f"feed-{index}", f"{index}" if index else None, 1 + index % 3)
        for index in range(200)
    ]
    create_df(
        spark, endpoints, "url STRING, request_body STRING, polls INT"
    ).write.parquet(str(tmp_path / "listed"))
    source = HttpSource(
        spark,
        {"endpoints": str(tmp_path / "listed"), "type": "POST", "pause": "0"},
        EchoTransport(),
    )
    typed_df = source.read_typed(StructType.fromDDL("timeout INT NOT NULL"), folders)
    expected = [(url, body, 5) for url, body, polls in endpoints for _ in range(polls)]
    assert row_multiset(typed_df, "url", "request_body", "timeout") == row_multiset(
        expected
    )


def test_slow_endpoint_does_not_block_others(spark, folders):
    options = {
        "url": " ".join(["slow", *map(str, range(30))]),
        "pause": "0",
        "polls": "3",
    }
    responses = (
        HttpSource(spark, options, StallOnceTransport("slow", seconds=6))
        .land_all(folders)
        .collect()
    )
    assert len(responses) == 93
    assert [
        row.url for row in sorted(responses, key=lambda row: row.fetched_at)[-3:]
    ] == ["slow"] * 3


def test_source_raises_on_poll_sequence_overflow(spark, folders, monkeypatch):
    monkeypatch.setattr("weirline.sources.http._POLLS_PER_TICK", 3)
    with pytest.raises(PySparkException, match="too many polls"):
        HttpSource(
            spark, {"url": "a", "pause": "0", "polls": "3"}, EchoTransport()
        ).land_all(folders)


def test_sink_distributes_single_partition_across_tasks(spark):
    receiver = StubReceiver(spark)
    HttpSink({"url": "a", "parallelism": "5"}, receiver.transport).post(
        spark.range(0, 50, numPartitions=1)
    )
    counts_per_task_df = (
        spark.read.text(receiver.transport.folder)
        .groupBy("_metadata.file_name")
        .count()
    )
    assert row_multiset(counts_per_task_df, "count") == row_multiset([(10,)] * 5)


def test_land_all_rejects_unbounded_source(spark, folders):
    with pytest.raises(ValueError, match="never end"):
        HttpSource(spark, {"url": "a"}, EchoTransport()).land_all(folders)


def test_sink_sends_one_json_post_per_row(spark):
    receiver = StubReceiver(spark)
    assert (
        HttpSink({"url": "a"}, RecordingTransport(receiver.transport.folder)).post(
            spark.range(3)
        )
        == 3
    )
    requests = sorted(
        Request(**json.loads(payload)) for (payload,) in receiver.received().collect()
    )
    headers = {"Content-Type": "application/json"}
    assert requests == [
        Request("POST", "a", headers, f'{{"id":{n}}}', 5) for n in range(3)
    ]


def test_sink_delivers_at_least_once_on_task_retry(spark):
    receiver = StubReceiver(spark)
    HttpSink(
        {"url": "a", "parallelism": "2"},
        DropFirstResponseTransport(receiver.transport.folder),
    ).post(spark.range(6))
    assert (receiver.received().count(), receiver.received().distinct().count()) == (
        8,
        6,
    )


@pytest.mark.parametrize(
    ("answer", "complaint"), [(None, "timed out"), ((503, ""), "status 503")]
)
def test_undeliverable_row_fails_job(spark, answer, complaint):
    with pytest.raises(PySparkException, match=complaint):
        HttpSink({"url": "a"}, ScriptedTransport({"a": [answer]})).post(spark.range(1))


def test_sink_rejects_unsupported_column_before_sending(spark, awkward_dir):
    receiver = StubReceiver(spark)
    with pytest.raises(ValueError, match="tags"):
        receiver.sink().post(read_table(spark, awkward_dir, "accounts"))
    assert receiver.received().isEmpty()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_json_export_preserves_account_values(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exported_df = http_json_export(spark, input_dir)
    expected_sql = """SELECT account_id, holder, active::INT, if(isfinite(balance), balance, NULL), credit_limit,
                       opened_on::VARCHAR, strftime(updated_at, '%Y-%m-%d %H:%M:%S') FROM accounts"""
    assert row_multiset(exported_df.drop("payload", "members")) == row_multiset(
        fetch_sql_rows(input_dir, expected_sql)
    )
    for row in exported_df.collect():
        payload = json.loads(row.payload)
        assert row.members == ",".join(sorted(payload))
        assert not {None, "NaN", "Infinity"} & set(payload.values())


class FakeNetwork:
    """Fake socket layer. Each connection serves the next list of raw responses, then disconnects."""

    def __init__(self, *connections: list[bytes]):
        self.waiting = list(connections)
        self.dialled = []
        self.sent = b""

    def connect(self, connection: http.client.HTTPConnection) -> None:
        if not self.waiting:
            raise ConnectionRefusedError("refused")
        self.dialled.append((connection.host, connection.port, connection.timeout))
        self._answers = iter(self.waiting.pop(0))
        connection.sock = self

    def sendall(self, data: bytes) -> None:
        self.sent += data

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(next(self._answers, b""))

    def close(self) -> None:
        return None


def build_raw_response(status: int, body: bytes, charset: str = "utf-8") -> bytes:
    head = f"HTTP/1.1 {status} X\r\nContent-Type: text/plain; charset={charset}\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body


def test_network_transport_reuses_connection_and_reconnects_when_stale(monkeypatch):
    network = FakeNetwork(
        [
            build_raw_response(200, "名".encode()),
            build_raw_response(500, b"\xe9", "latin-1"),
        ],
        [build_raw_response(200, b"ok", "odd")],
    )
    monkeypatch.setattr(
        http.client.HTTPConnection,
        "connect",
        lambda connection: network.connect(connection),
    )
    request = Request(
        "POST", "feed.invalid:81/in?next=http://x", {"X-Token": "t"}, "é", 5
    )
    with NetworkTransport() as transport:
        assert [transport.send(request) for _ in range(3)] == [
            (200, "名"),
            (500, "é"),
            (200, "ok"),
        ]
        with pytest.raises(TransportError, match="refused"):
            transport.send(request)
    assert network.dialled == [("feed.invalid", 81, 5)] * 2
    assert network.sent.startswith(b"POST /in?next=http://x HTTP/1.1\r\n")
    assert network.sent.endswith("Content-Length: 2\r\nX-Token: t\r\n\r\né".encode())


@pytest.mark.parametrize("url", ["", "file:///etc/hosts", "feed.invalid:port"])
def test_invalid_url_raises_transport_error(url):
    with NetworkTransport() as transport, pytest.raises(TransportError):
        transport.send(Request("GET", url, {}, None, 5))
