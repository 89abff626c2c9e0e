"""Transports send the requests of a single task. They are pickled and opened on the executor as context managers."""

import http.client
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import NamedTuple, Self
from urllib.parse import urlsplit

from pyarrow import fs


class Request(NamedTuple):
    method: str
    url: str
    headers: Mapping[str, str]
    body: str | None
    timeout: float
    poll_no: int | None = None


class Response(NamedTuple):
    status: int
    body: str | None


class TransportError(Exception):
    """Raised when a request fails without a response."""


class Transport(ABC):
    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        return None

    @abstractmethod
    def send(self, request: Request) -> Response:
        """Return the response regardless of status, or raise ``TransportError``. Must be thread-safe for sources."""


class NetworkTransport(Transport):
    """HTTP and HTTPS transport that pools connections to the most recently used hosts."""

    connection_types = {
        "http": http.client.HTTPConnection,
        "https": http.client.HTTPSConnection,
    }
    max_idle = 64

    def __enter__(self) -> Self:
        self._idle: list[tuple[tuple[str, str], http.client.HTTPConnection]] = []
        self._lock = threading.Lock()
        return self

    def __exit__(self, *exc_info) -> None:
        while self._idle:
            self._idle.pop()[1].close()

    def _take_idle(self, host: tuple[str, str]) -> http.client.HTTPConnection | None:
        with self._lock:
            indices = [
                index
                for index, (idle_host, _) in enumerate(self._idle)
                if idle_host == host
            ]
            return self._idle.pop(indices[-1])[1] if indices else None

    def send(self, request: Request) -> Response:
        try:
            parsed_url = urlsplit(
                request.url
                if "://" in request.url.partition("?")[0]
                else f"http://{request.url}"
            )
            if (
                parsed_url.scheme not in self.connection_types
                or not parsed_url.hostname
            ):
                raise ValueError("not an HTTP address")
            host = (parsed_url.scheme, parsed_url.netloc)
            target = (parsed_url.path or "/") + (
                f"?{parsed_url.query}" if parsed_url.query else ""
            )
            if connection := self._take_idle(host):
                try:
                    return self._exchange(host, connection, target, request)
                except ConnectionError:
                    # Retry, since the server may have closed the connection while it was idle.
                    return self.send(request)
            connection = self.connection_types[parsed_url.scheme](
                parsed_url.netloc, timeout=request.timeout
            )
            return self._exchange(host, connection, target, request)
        except (OSError, ValueError, http.client.HTTPException) as error:
            raise TransportError(f"{type(error).__name__}: {error}") from error

    def _exchange(
        self,
        host: tuple[str, str],
        connection: http.client.HTTPConnection,
        target: str,
        request: Request,
    ) -> Response:
        try:
            payload = None if request.body is None else request.body.encode()
            connection.request(request.method, target, payload, dict(request.headers))
            response = connection.getresponse()
            content = response.read()
        except Exception:
            connection.close()
            raise
        with self._lock:
            self._idle.append((host, connection))
            if len(self._idle) > self.max_idle:
                self._idle.pop(0)[1].close()
        try:
            return Response(
                response.status,
                content.decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                ),
            )
        except LookupError:
            return Response(response.status, content.decode("utf-8", "replace"))


class SpoolTransport(Transport):
    """Stub transport for dry runs that accepts every request and writes its body as a line of text.

    ``folder_uri`` must point to an existing shared folder. Each task attempt commits one file there on exit,
    so a retried task delivers duplicate rows, as it would to a real endpoint.
    """

    def __init__(self, folder_uri: str):
        self.folder = folder_uri

    def __enter__(self) -> Self:
        self._files, self._root = fs.FileSystem.from_uri(self.folder)
        self._name = f"{uuid.uuid4().hex}.jsonl"
        self._spool = self._files.open_output_stream(
            f"{self._root}/_{self._name}", buffer_size=1 << 20
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self._spool.close()
        self._files.move(f"{self._root}/_{self._name}", f"{self._root}/{self._name}")

    def send(self, request: Request) -> Response:
        self._spool.write(f"{request.body}\n".encode())
        return Response(204, "")
