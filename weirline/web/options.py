"""Options for the HTTP source and sink, validated before any job starts."""

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

# Response timeout and delay between polls of an endpoint, both in seconds.
DEFAULT_TIMEOUT = 5.0
DEFAULT_PAUSE = 1.0
DEFAULT_POLLS_PER_BATCH = 10
DEFAULT_CONNECTIONS = 16

_SHARED_OPTIONS = ("url", "type", "headers", "format", "timeout")
_SINK_OPTIONS = (*_SHARED_OPTIONS, "parallelism")
_SOURCE_OPTIONS = (
    *_SHARED_OPTIONS,
    "body",
    "connections",
    "endpoints",
    "pause",
    "polls",
    "polls_per_batch",
)


def validate_option_names(
    options: Mapping[str, str], known: Collection[str], required: Collection[str] = ()
) -> None:
    """Reject unknown options, and required ones that are missing or blank."""
    if unknown := sorted(set(options) - set(known)):
        raise ValueError(
            f"unknown options: {', '.join(unknown)}; the known ones are {', '.join(sorted(known))}"
        )
    if missing := [name for name in required if not (options.get(name) or "").strip()]:
        raise ValueError(f"missing or blank options: {', '.join(missing)}")


def _parse_number(
    options: Mapping[str, str],
    name: str,
    number_type: type,
    default: float | None,
    min_value: float,
):
    if name not in options:
        return default
    try:
        value = number_type(options[name])
    except ValueError:
        value = math.nan
    if not min_value <= value < math.inf:
        raise ValueError(
            f"option {name} must be a number of at least {min_value}, not {options[name]!r}"
        )
    return value


def _parse_headers(headers_json: str) -> dict[str, str]:
    try:
        headers = json.loads(headers_json)
    except ValueError:
        headers = None
    if not isinstance(headers, dict) or not all(
        isinstance(value, str) for value in headers.values()
    ):
        raise ValueError("option headers must be a JSON object of strings")
    if "content-type" in map(str.lower, headers):
        return headers
    return {"Content-Type": "application/json", **headers}


@dataclass(frozen=True)
class HttpOptions:
    """Validated HTTP configuration, parsed from these string options:

    ``url``
        The endpoint URL; the scheme defaults to ``http://``. A source accepts several, separated by whitespace.
    ``endpoints``
        Source-only alternative to ``url``: the path to a Parquet table listing any number of endpoints in a
        ``url`` column. Its optional ``request_body`` and ``polls`` columns override ``body`` and ``polls``.
    ``type``
        The HTTP method, case-insensitive: ``GET`` (the source default) or ``POST`` (the only method for a sink).
    ``body``
        The request body that a POST source sends with every request.
    ``headers``
        Request headers as a JSON object. ``Content-Type`` defaults to ``application/json``.
    ``format``
        Only ``json`` is supported.
    ``timeout``, ``pause``
        Response timeout (default 5) and delay between polls of an endpoint (default 1), in seconds.
    ``polls``, ``polls_per_batch``
        Number of times a source polls each endpoint in total (default unlimited) and per micro-batch (default 10).
    ``connections``
        Number of endpoints each source task polls concurrently (default 16).
    ``parallelism``
        Number of sink tasks that post concurrently (default one per cluster core).
    """

    urls: tuple[str, ...]
    endpoints: str | None
    method: str
    body: str | None
    headers: Mapping[str, str]
    timeout: float
    pause: float
    polls: int | None
    polls_per_batch: int
    connections: int
    parallelism: int | None

    @classmethod
    def for_source(cls, options: Mapping[str, str]) -> "HttpOptions":
        if "url" in options and "endpoints" in options:
            raise ValueError("give either url or endpoints, not both")
        validate_option_names(
            options, _SOURCE_OPTIONS, ["endpoints" if "endpoints" in options else "url"]
        )
        return cls._parse(options, ("GET", "POST"))

    @classmethod
    def for_sink(cls, options: Mapping[str, str]) -> "HttpOptions":
        validate_option_names(options, _SINK_OPTIONS, ["url"])
        if len(options["url"].split()) > 1:
            raise ValueError("a sink takes one url")
        return cls._parse(options, ("POST",))

    @classmethod
    def _parse(
        cls, options: Mapping[str, str], allowed_methods: tuple[str, ...]
    ) -> "HttpOptions":
        method = options.get("type", allowed_methods[0]).strip().upper()
        if method not in allowed_methods:
            raise ValueError(
                f"option type must be {' or '.join(allowed_methods)}, not {options['type']!r}"
            )
        if options.get("format", "json").strip().lower() != "json":
            raise ValueError(f"option format must be json, not {options['format']!r}")
        return cls(
            urls=tuple(dict.fromkeys(options.get("url", "").split())),
            endpoints=options.get("endpoints"),
            method=method,
            body=options.get("body"),
            headers=_parse_headers(options.get("headers", "{}")),
            timeout=_parse_number(options, "timeout", float, DEFAULT_TIMEOUT, 0.001),
            pause=_parse_number(options, "pause", float, DEFAULT_PAUSE, 0),
            polls=_parse_number(options, "polls", int, None, 1),
            polls_per_batch=_parse_number(
                options, "polls_per_batch", int, DEFAULT_POLLS_PER_BATCH, 1
            ),
            connections=_parse_number(
                options, "connections", int, DEFAULT_CONNECTIONS, 1
            ),
            parallelism=_parse_number(options, "parallelism", int, None, 1),
        )
