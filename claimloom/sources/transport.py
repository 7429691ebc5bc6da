"""HTTP transport for feed endpoints, with timeouts and retries."""

import codecs
import http.client
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from http import HTTPStatus

# Encodings detectable from the leading bytes: byte order marks, and "<" in UTF-16.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_XML_DECLARATION = re.compile(rb"""\s*<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)""")


@dataclass(frozen=True)
class Request:
    """An HTTP GET request, or a POST if ``form`` is set. Headers and form may contain secrets."""

    url: str
    timeout: float
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    form: str | None = field(default=None, repr=False)


@dataclass(frozen=True)
class Response:
    """An HTTP response. If none was received, ``status`` is None and ``error`` gives the reason."""

    status: int | None
    text: str | None = None
    error: str | None = None

    @property
    def ok(self) -> bool:
        """Whether the request succeeded."""
        return self.status is not None and self.status < HTTPStatus.BAD_REQUEST

    @property
    def worth_retrying(self) -> bool:
        """Whether the request failed with a transient error and may succeed on retry."""
        return (
            self.status
            in (None, HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
            or self.status >= HTTPStatus.INTERNAL_SERVER_ERROR
        )


Transport = Callable[[Request], Response]


def http_transport(request: Request) -> Response:
    """Send a request over the network. Failures are returned, not raised."""
    try:
        http_request = urllib.request.Request(
            request.url, request.form and request.form.encode()
        )
        for name, value in request.headers.items():
            # Credentials must not be forwarded on a redirect to another host.
            http_request.add_unredirected_header(name, value)
        with urllib.request.urlopen(
            http_request, timeout=request.timeout
        ) as http_response:
            charset = http_response.headers.get_content_charset()
            return Response(
                http_response.status, decode_body(http_response.read(), charset)
            )
    except urllib.error.HTTPError as exc:
        return Response(exc.code, error=f"HTTP {exc.code} {exc.reason}")
    except (OSError, http.client.HTTPException) as exc:
        return Response(None, error=f"{type(exc).__name__}: {exc}")
    except ValueError as exc:
        # Omit the exception message, which may quote a header and leak a secret.
        return Response(
            None, error=f"unusable request or answer ({type(exc).__name__})"
        )


def decode_body(body: bytes, charset: str | None = None) -> str | None:
    """Decode a response body, or return None (a malformed page) if no encoding works.

    Tries the byte order mark, the HTTP ``charset``, the XML declaration and UTF-8, in that order.
    """
    bom_encodings = [
        name for signature, name in _BOM_ENCODINGS.items() if body.startswith(signature)
    ]
    declaration = _XML_DECLARATION.match(body)
    # A declaration that is readable as ASCII cannot be UTF-16 or UTF-32, whatever it declares.
    is_ascii_compatible = declaration and not re.match(
        rb"(?i)utf-?(16|32)", declaration[1]
    )
    for encoding in filter(
        None,
        [
            *bom_encodings,
            charset,
            is_ascii_compatible and declaration[1].decode(),
            "utf-8",
        ],
    ):
        with suppress(UnicodeError, LookupError):
            return body.decode(encoding)
    return None


def with_retries(
    transport: Transport, max_retries: int, initial_backoff_seconds: float
) -> Transport:
    """Wrap a transport to retry transient failures with exponential backoff."""

    def send(request: Request) -> Response:
        response = transport(request)
        for attempt in range(max_retries):
            if not response.worth_retrying:
                break
            time.sleep(initial_backoff_seconds * 2**attempt)
            response = transport(request)
        return response

    return send
