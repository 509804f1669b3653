"""A page getter for HTTP sources."""

import gzip
import http.client
import os
import threading
import zlib
from collections.abc import Mapping
from urllib.parse import urlencode, urlsplit

from paged_events.functions.replies import REQUEST_TIMEOUT_MS
from paged_events.sources.fetching import PageRequest, Reply


class HttpGetter:
    """Sends ``GET url?limit=...&cursor=...`` over a per-thread keep-alive connection, with gzip support.

    ``urls`` maps each endpoint to a URL template, in which ``{feed_id}`` is substituted. The API key is read
    on the executor from the environment variable ``key_variable``, so it is never serialized with a job or
    logged. Redirects aren't followed, so the key can't leak to another host. If ``send_range`` is set, the
    chunk's bounds are sent as ``since`` and ``until``, for sources that support server-side filtering.
    """

    def __init__(
        self,
        urls: Mapping[str, str],
        key_variable: str | None = None,
        *,
        send_range: bool = False,
        timeout_ms: float = REQUEST_TIMEOUT_MS,
    ):
        self._timeout_ms = timeout_ms
        self._urls = dict(urls)
        self._key_variable = key_variable
        self._send_range = send_range
        self._connections: dict[tuple[int, str, str], http.client.HTTPConnection] = {}

    def __call__(self, request: PageRequest) -> Reply:
        url = urlsplit(self._urls[request.endpoint].format(feed_id=request.feed_id))
        parameters = {"limit": request.limit, "cursor": request.cursor}
        if self._send_range:
            parameters |= {"since": request.since, "until": request.until}
        headers = {"Accept": "application/json", "Accept-Encoding": "gzip"}
        if self._key_variable:
            headers["X-API-Key"] = os.environ[self._key_variable]

        connection = self._connection(url.scheme, url.netloc)
        query = "&".join(filter(None, (url.query, urlencode(parameters))))
        try:
            connection.request("GET", f"{url.path or '/'}?{query}", headers=headers)
            response = connection.getresponse()
            body = response.read()
            if response.getheader("Content-Encoding") == "gzip":
                body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error, http.client.HTTPException) as error:
            connection.close()
            raise ConnectionError(f"no usable reply from {url.hostname}") from error
        return Reply(
            response.status, body.decode(errors="replace"), dict(response.getheaders())
        )

    def _connection(self, scheme: str, host: str) -> http.client.HTTPConnection:
        key = threading.get_ident(), scheme, host
        if key not in self._connections:
            connection_cls = {
                "http": http.client.HTTPConnection,
                "https": http.client.HTTPSConnection,
            }[scheme]
            self._connections[key] = connection_cls(
                host, timeout=self._timeout_ms / 1000
            )
        return self._connections[key]
