"""Storage zones: folders or buckets whose files are addressed by key.

Spark's file sources skip empty files and names starting with '.' or '_', treat brackets as
glob patterns and ``a=b`` folders as partition columns, and cannot copy raw bytes. File-level
operations therefore use Arrow file systems, which can be serialized to executors.
"""

import errno
import math
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyarrow import fs
from pyspark.sql import SparkSession

from quayside.errors import InvalidStorageKey
from quayside.sources import object_store
from quayside.sources.object_store import (
    MAX_REQUEST_BYTES,
    ObjectStoreClient,
    split_into_parts,
)

CHUNK_BYTES = 8 * 1024 * 1024
MAX_NAME_BYTES = 255
STAGING_FOLDER = "_landing"
REQUEST_LIMIT_SETTING = "spark.quayside.maxRequestBytes"

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_KEY_ERRORS = {errno.EEXIST, errno.EISDIR, errno.ENAMETOOLONG, errno.ENOTDIR}

# Maps Hadoop S3A settings to their Arrow S3FileSystem equivalents.
_S3_ARGUMENTS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


class Entry(NamedTuple):
    """A file or folder, identified by its path relative to the zone root."""

    key: str
    is_folder: bool
    size_bytes: int | None = None
    modified_ns: int | None = None


@dataclass(frozen=True)
class Zone:
    """A storage location, addressed as ``uri`` by Spark and as ``root`` by ``store`` and ``api``.

    ``request_bytes`` is the maximum size of a single upload or copy request.
    """

    uri: str
    root: str
    staging: str
    store: fs.FileSystem = field(repr=False)
    api: ObjectStoreClient | None = field(default=None, repr=False)
    request_bytes: int = MAX_REQUEST_BYTES

    @property
    def has_folders(self) -> bool:
        """False for object stores, where folders are only key prefixes."""
        return not self.store.type_name.endswith(("s3", "gcs"))

    def path(self, key: str) -> str:
        return f"{self.root}/{key}" if key else self.root or "/"

    def child(self, key: str) -> Self:
        """Return the zone rooted at ``key``. Its temporary files stay outside it, in this zone's staging folder."""
        return replace(self, uri=f"{self.uri}/{key}", root=self.path(key))

    def create(self) -> None:
        if not self.is_folder(""):
            self.store.create_dir(self.root)

    def info(self, key: str) -> fs.FileInfo:
        """Return file metadata. Missing or invalid keys are ``NotFound``; permission and other errors propagate."""
        try:
            with _translate_key_errors(key):
                return self.store.get_file_info(self.path(key))
        except InvalidStorageKey:
            return fs.FileInfo("", fs.FileType.NotFound)

    def exists(self, key: str) -> bool:
        return self.info(key).type != fs.FileType.NotFound

    def is_folder(self, key: str) -> bool:
        return self.info(key).type == fs.FileType.Directory

    def entries(self, folder: str, measured: float = math.inf) -> Iterator[Entry]:
        """List a folder non-recursively, including hidden and empty files. A missing folder yields nothing.

        Where size and modification time need a separate stat call, only the first ``measured`` entries include them.
        """
        prefix = f"{folder}/" if folder else ""
        if isinstance(self.store, fs.LocalFileSystem):
            # Arrow loads the whole listing into memory; os.scandir streams folders of any size.
            with suppress(FileNotFoundError), os.scandir(
                self.path(folder)
            ) as dir_entries:
                for index, item in enumerate(dir_entries):
                    with suppress(FileNotFoundError):
                        if item.is_dir(follow_symlinks=False):
                            yield Entry(prefix + item.name, True)
                        elif item.is_file() and index >= measured:
                            yield Entry(prefix + item.name, False)
                        elif item.is_file():
                            yield Entry(
                                prefix + item.name,
                                False,
                                item.stat().st_size,
                                item.stat().st_mtime_ns,
                            )
        else:
            for item in self.store.get_file_info(
                fs.FileSelector(self.path(folder), allow_not_found=True)
            ):
                yield Entry(
                    prefix + item.base_name, not item.is_file, item.size, item.mtime_ns
                )

    def chunks(self, key: str) -> Iterator[bytes]:
        """Stream a file's content in chunks."""
        with self.store.open_input_file(self.path(key)) as source:
            chunk_bytes = min(CHUNK_BYTES, source.size())
            while chunk := source.read(chunk_bytes):
                yield chunk

    def put(
        self, key: str, chunks: Iterable[bytes], *, overwrite: bool = False
    ) -> bool:
        """Write a file of any size and return whether it was written. Skip existing keys unless ``overwrite`` is set.

        Data is first staged in a multipart upload or temporary file, so the write is
        atomic and task retries are safe.
        """
        if not overwrite and self.exists(key):
            return False
        parts = split_into_parts(chunks, self.request_bytes)
        if self.api:
            return self.api.upload(
                self.path(key), parts, lambda: overwrite or not self.exists(key)
            )
        staged_path = f"{self.staging}/{uuid.uuid4().hex}.part"
        if self.has_folders:
            self.store.create_dir(self.staging)
        committed = False
        try:
            with self.store.open_output_stream(staged_path, compression=None) as sink:
                size = sum(map(sink.write, parts))
            if size > self.request_bytes and self.store.type_name.endswith("s3"):
                raise InvalidStorageKey(
                    f"{key!r} is too large for one copy; install boto3 to upload it in parts"
                )
            committed = self.adopt(staged_path, key, overwrite=overwrite)
        finally:
            if not committed:
                with suppress(OSError):
                    self.store.delete_file(staged_path)
        return committed

    def adopt(self, staged_path: str, key: str, *, overwrite: bool = False) -> bool:
        """Move a staged file or folder to ``key``. Return False if the key exists and ``overwrite`` is not set."""
        if not overwrite and self.exists(key):
            return False
        with _translate_key_errors(key):
            if self.has_folders:
                # Validate first, so a failed move doesn't leave parent folders that block other keys.
                if any(
                    len(segment) > MAX_NAME_BYTES
                    for segment in key.encode().split(b"/")
                ):
                    raise InvalidStorageKey(repr(key))
                self.store.create_dir(posixpath.dirname(self.path(key)))
            self.store.move(staged_path, self.path(key))
        return True


@contextmanager
def _translate_key_errors(key: str) -> Iterator[None]:
    """Raise ``InvalidStorageKey`` for errors caused by the key and let storage failures propagate."""
    if "\0" in key:
        raise InvalidStorageKey(repr(key))
    try:
        yield
    except OSError as error:
        if error.errno in _KEY_ERRORS:
            raise InvalidStorageKey(repr(key)) from error
        raise


def s3_arguments(spark: SparkSession) -> dict[str, str]:
    """Return the session's S3A endpoint and credentials. If unset, Arrow uses the default AWS credential chain."""
    settings = {
        name: spark.conf.get(f"spark.hadoop.fs.s3a.{name}", None)
        for name in _S3_ARGUMENTS
    }
    s3_kwargs = {
        _S3_ARGUMENTS[name]: value for name, value in settings.items() if value
    }
    if (
        spark.conf.get("spark.hadoop.fs.s3a.connection.ssl.enabled", "true").lower()
        == "false"
    ):
        s3_kwargs["scheme"] = "http"
    return s3_kwargs


def _split_uri(location: str) -> tuple[str, str, str]:
    """Return scheme, authority and path, normalized as in Spark but not URL-decoded. Bare paths default to ``file``."""
    uri_match = _URI_PATTERN.fullmatch(location)
    scheme, authority, path = (
        uri_match.groups("") if uri_match else ("file", "", os.path.abspath(location))
    )
    return (
        scheme.lower(),
        authority,
        posixpath.normpath("/" + path.lstrip("/")).rstrip("/"),
    )


def to_full_uri(location: str) -> str:
    """Return a fully qualified URI that Spark and Arrow resolve to the same location."""
    scheme, authority, path = _split_uri(location)
    return f"file:{path}" if scheme == "file" else f"{scheme}://{authority}{path}"


def resolve_zone(location: str, s3: Mapping[str, str]) -> Zone:
    scheme, authority, path = _split_uri(location)
    if scheme == "file":
        store, base_path = fs.LocalFileSystem(), ""
    elif scheme in ("s3", "s3a"):
        store = fs.S3FileSystem(allow_bucket_creation=True, **s3)
        base_path = authority
    else:
        store, base_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    root = base_path.rstrip("/") + path
    s3_client = (
        object_store.create_s3_client(s3)
        if scheme in ("s3", "s3a") and authority
        else None
    )
    return Zone(
        to_full_uri(location), root, f"{root}/{STAGING_FOLDER}", store, s3_client
    )


def open_zone(spark: SparkSession, location: str) -> Zone:
    request_bytes = int(spark.conf.get(REQUEST_LIMIT_SETTING, str(MAX_REQUEST_BYTES)))
    if request_bytes < 1:
        raise ValueError(f"{REQUEST_LIMIT_SETTING} must be positive")
    zone = resolve_zone(
        location, s3_arguments(spark) if location.lower().startswith("s3") else {}
    )
    return replace(zone, request_bytes=request_bytes)


def list_zones(spark: SparkSession, store_root: str) -> list[str]:
    """Return the names of all zones under ``store_root``, including empty ones."""
    entries = open_zone(spark, store_root).entries("")
    return sorted(
        entry.key
        for entry in entries
        if entry.is_folder and entry.key != STAGING_FOLDER
    )
