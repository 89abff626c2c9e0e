"""Fake transports that need no network access. All URLs and responses are synthetic."""

import json
import sys
import time

from pyspark import TaskContext, cloudpickle

from weirline.web.transport import (
    Request,
    Response,
    SpoolTransport,
    Transport,
    TransportError,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTransport(Transport):
    """Returns a URL's n-th scripted ``(status, body)`` on its n-th poll. Raises if that entry is None or missing."""

    def __init__(self, scripts: dict[str, list]):
        self.scripts = scripts

    def send(self, request: Request) -> Response:
        response = dict(enumerate(self.scripts.get(request.url, []), 1)).get(
            request.poll_no or 1
        )
        if response is None:
            raise TransportError("timed out")
        return Response(*response)


class EchoTransport(Transport):
    """Echoes the full request as a JSON response body."""

    def send(self, request: Request) -> Response:
        return Response(200, json.dumps(request._asdict()))


class StallOnceTransport(EchoTransport):
    """Delays the response to the first poll of ``url`` by ``seconds``."""

    def __init__(self, url: str, seconds: float):
        self.url = url
        self.seconds = seconds

    def send(self, request: Request) -> Response:
        if (request.url, request.poll_no) == (self.url, 1):
            time.sleep(self.seconds)
        return super().send(request)


class RecordingTransport(SpoolTransport):
    """Spools the full request as JSON instead of just its body."""

    def send(self, request: Request) -> Response:
        return super().send(request._replace(body=json.dumps(request._asdict())))


class DropFirstResponseTransport(SpoolTransport):
    """Delivers the request, then raises on a task's first attempt to simulate a lost response."""

    def send(self, request: Request) -> Response:
        response = super().send(request)
        if TaskContext.get().attemptNumber() == 0:
            raise TransportError("connection reset")
        return response
