"""Fetch source files from a publisher's URI or from a mirror of recorded responses."""

import urllib.request
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import SourceUnavailable
from quayside.sources.zones import CHUNK_BYTES, resolve_zone, s3_arguments

# Streams the bytes at a URI or raises SourceUnavailable. Runs on executors.
Fetch = Callable[[str], Iterator[bytes]]


def is_http_url(address: str) -> bool:
    return address.lower().startswith(("https://", "http://"))


class SourceVersion(NamedTuple):
    """A version of a source file. The ``tag`` changes whenever the content does."""

    size_bytes: int
    tag: str


@dataclass(frozen=True)
class Fetcher:
    """Streams a source file over HTTP or from storage without loading it into memory."""

    s3: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 300.0

    def __call__(self, address: str) -> Iterator[bytes]:
        with _translate_source_errors(address):
            if is_http_url(address):
                yield from self._download(address)
            else:
                yield from resolve_zone(address, self.s3).chunks("")

    def version(self, address: str) -> SourceVersion | None:
        """Return the source's current version, or None if consistent range reads cannot be guaranteed."""
        with suppress(SourceUnavailable), _translate_source_errors(address):
            return (
                self._download_range(address, 0, 1)[1]
                if is_http_url(address)
                else self._stored_version(address)
            )
        return None

    def read_range(
        self, address: str, expected_version: SourceVersion, offset: int, length: int
    ) -> bytes:
        """Read a byte range. Raise ``SourceUnavailable`` if it is incomplete or the source version has changed."""
        with _translate_source_errors(address):
            if is_http_url(address):
                body, actual_version = self._download_range(address, offset, length)
            else:
                source = resolve_zone(address, self.s3)
                with source.store.open_input_file(source.root) as file:
                    body, actual_version = file.read_at(
                        length, offset
                    ), self._stored_version(address)
            if actual_version != expected_version or len(body) != length:
                raise ValueError(
                    "the range is incomplete, or belongs to another version"
                )
            return body

    def _stored_version(self, address: str) -> SourceVersion | None:
        info = resolve_zone(address, self.s3).info("")
        return (
            SourceVersion(info.size, str(info.mtime_ns))
            if info.is_file and info.mtime_ns is not None
            else None
        )

    def _download_range(
        self, address: str, offset: int, length: int
    ) -> tuple[bytes, SourceVersion]:
        requested_range = f"{offset}-{offset + length - 1}"
        request = urllib.request.Request(
            address, headers={"Range": f"bytes={requested_range}"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            returned_range, _, total_size = response.headers.get(
                "Content-Range", ""
            ).partition("/")
            # Weak ETags (prefixed with 'W/') do not guarantee byte-identical content.
            etag = response.headers.get("ETag", "")
            if (
                response.status != 206
                or returned_range != f"bytes {requested_range}"
                or not etag.startswith('"')
            ):
                raise HTTPException(
                    "the publisher does not serve ranges of one version"
                )
            return response.read(length), SourceVersion(int(total_size), etag)

    def _download(self, address: str) -> Iterator[bytes]:
        with urllib.request.urlopen(address, timeout=self.timeout_seconds) as response:
            if response.status != 200:
                raise HTTPException(f"status {response.status}")
            received_bytes = 0
            while chunk := response.read(CHUNK_BYTES):
                received_bytes += len(chunk)
                yield chunk
            # A dropped connection looks like the end of the body unless the length is checked.
            content_length = response.headers.get("Content-Length")
            if content_length is not None and int(content_length) != received_bytes:
                raise HTTPException(
                    f"received {received_bytes} of {content_length} bytes"
                )


@contextmanager
def _translate_source_errors(address: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError, HTTPException) as error:
        # Omit the query string from the message, since signed URLs carry credentials there.
        raise SourceUnavailable(
            f"{address.partition('?')[0]}: {type(error).__name__}"
        ) from error


def default_fetcher(spark: SparkSession) -> Fetcher:
    return Fetcher(s3_arguments(spark))


def get_available_sources(mirror_df: DataFrame) -> DataFrame:
    """Return ``source_uri`` and ``content`` for mirrored sources with status 200 and non-null content.

    A mirror holds one recorded response per URI: ``source_uri``, ``http_status`` and ``content``.
    """
    is_available = (F.col("http_status") == 200) & F.col("content").isNotNull()
    return mirror_df.filter(is_available).select("source_uri", "content")
