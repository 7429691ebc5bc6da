"""Authentication schemes for feed endpoints: API key, HTTP Basic and OAuth 2.0."""

import base64
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol
from urllib.parse import quote, urlencode

from claimloom.sources.transport import Request, Transport

_TOKEN_TIMEOUT_SECONDS = 30


class AuthenticationError(Exception):
    """A source's credentials are missing or were rejected. The message never contains secrets."""


class Credentials(Protocol):
    """Interface for providing the authentication headers that a source requires."""

    def headers(self, transport: Transport) -> dict[str, str]:
        """Return the authentication headers, using ``transport`` to request a token if needed."""


@dataclass(frozen=True)
class ApiKey:
    """A static API key, sent in a source-specific header."""

    header: str
    key: str = field(repr=False)

    def headers(self, transport: Transport) -> dict[str, str]:
        """Return the API key header."""
        return {self.header: self.key}


@dataclass(frozen=True)
class BasicAuth:
    """HTTP Basic credentials, used by the legacy XML feeds."""

    username: str
    password: str = field(repr=False)

    def headers(self, transport: Transport) -> dict[str, str]:
        """Return the Basic ``Authorization`` header (RFC 7617)."""
        encoded = base64.b64encode(f"{self.username}:{self.password}".encode())
        return {"Authorization": f"Basic {encoded.decode()}"}


@dataclass(frozen=True)
class OAuthClient:
    """OAuth 2.0 client credentials grant (RFC 6749)."""

    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    scopes: Sequence[str] = ()

    def headers(self, transport: Transport) -> dict[str, str]:
        """Request a new access token and return it in a Bearer ``Authorization`` header."""
        form_data = {
            "grant_type": "client_credentials",
            "client_id": self.client_id,
            "client_secret": self.client_secret,
        }
        if self.scopes:
            form_data["scope"] = " ".join(self.scopes)
        response = transport(
            Request(self.token_url, _TOKEN_TIMEOUT_SECONDS, form=urlencode(form_data))
        )
        if not response.ok:
            raise AuthenticationError(
                f"token request failed: {response.error or response.status}"
            )
        try:
            token = json.loads(response.text)["access_token"]
        except (ValueError, KeyError, TypeError):
            token = None
        if not token:
            raise AuthenticationError("the token endpoint sent no token")
        return {"Authorization": f"Bearer {token}"}


_AUTH_SCHEMES = {"api_key": ApiKey, "basic": BasicAuth, "oauth2": OAuthClient}


def make_credentials_loader(folder: str) -> Callable[[str], Credentials]:
    """Return a function that loads credentials from ``<folder>/<source name>.json`` on an executor.

    Each file contains a ``scheme`` (``api_key``, ``basic`` or ``oauth2``) and that scheme's fields.
    Secrets loaded this way never appear in a query plan, a task description or the event log.
    """

    def load_credentials(source_name: str) -> Credentials:
        try:
            secret = json.loads(
                Path(folder, f"{quote(source_name, safe='')}.json").read_text()
            )
            return _AUTH_SCHEMES[secret.pop("scheme")](**secret)
        except (OSError, ValueError, KeyError, TypeError):
            raise AuthenticationError(f"no usable secret for {source_name}") from None

    return load_credentials
