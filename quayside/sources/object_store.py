"""S3 operations that Arrow's file system lacks: aborting uploads and paginated listing from a given key.

Both use an S3 client from the optional ``boto3`` dependency.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from importlib import import_module
from importlib.util import find_spec
from os.path import commonprefix
from typing import Any

# S3 limits on the size of one upload or copy request and on the number of parts per upload.
MAX_REQUEST_BYTES = 5 * 1024**3
MAX_PARTS = 10_000
INITIAL_PART_BYTES = 16 * 1024 * 1024
PARTS_PER_DOUBLING = 1000
KEYS_PER_PAGE = 1000

_MAX_UNICODE_CHAR = "\U0010ffff"
# Maps Arrow S3FileSystem arguments to their boto3 client equivalents.
_CLIENT_ARGUMENTS = {
    "region": "region_name",
    "access_key": "aws_access_key_id",
    "secret_key": "aws_secret_access_key",
    "session_token": "aws_session_token",
}


class ObjectStoreClient:
    """Picklable S3 client that connects lazily, once per task. Paths have the form ``bucket/key``."""

    def __init__(self, client_factory: Callable[[], Any]) -> None:
        self._connect = client_factory
        self._connection = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_connection": None}

    @property
    def _client(self) -> Any:
        self._connection = self._connection or self._connect()
        return self._connection

    def upload(
        self, path: str, parts: Iterable[bytes], should_commit: Callable[[], bool]
    ) -> bool:
        """Run an atomic multipart upload. Abort it on failure or if ``should_commit`` returns False."""
        upload_id, completed = self.begin(path), False
        try:
            etags = [
                self.put_part(path, upload_id, part_number, part)
                for part_number, part in enumerate(parts, 1)
            ]
            if should_commit():
                self.complete(path, upload_id, etags)
                completed = True
        finally:
            if not completed:
                self.abandon(path, upload_id)
        return completed

    def begin(self, path: str) -> str:
        """Start a multipart upload and return its ID, which any task can use to upload parts."""
        return self._client.create_multipart_upload(**_parse_object_path(path))[
            "UploadId"
        ]

    def put_part(self, path: str, upload_id: str, part_number: int, body: bytes) -> str:
        """Upload a part (numbered from 1) and return its ETag. This call is idempotent."""
        return self._client.upload_part(
            **_parse_object_path(path),
            UploadId=upload_id,
            PartNumber=part_number,
            Body=body,
        )["ETag"]

    def complete(self, path: str, upload_id: str, etags: Sequence[str]) -> None:
        parts = [
            {"PartNumber": part_number, "ETag": etag}
            for part_number, etag in enumerate(etags, 1)
        ]
        self._client.complete_multipart_upload(
            **_parse_object_path(path),
            UploadId=upload_id,
            MultipartUpload={"Parts": parts},
        )

    def abandon(self, path: str, upload_id: str) -> None:
        # Suppress abort errors so they don't mask the original failure.
        with suppress(Exception):
            self._client.abort_multipart_upload(
                **_parse_object_path(path), UploadId=upload_id
            )

    def objects(
        self, folder: str, start_after: str = "", until: str | None = None
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the folder-relative key, size and modification time (ns) of each object in ``(start_after, until]``."""
        bucket, _, prefix = f"{folder}/".partition("/")
        while True:
            page = self._client.list_objects_v2(
                Bucket=bucket,
                Prefix=prefix,
                StartAfter=prefix + start_after,
                MaxKeys=KEYS_PER_PAGE,
            )
            for item in page.get("Contents", []):
                start_after = item["Key"].removeprefix(prefix)
                if until is not None and start_after > until:
                    return
                yield start_after, item["Size"], round(
                    item["LastModified"].timestamp() * 1000
                ) * 1_000_000
            if not page["IsTruncated"]:
                return


def _parse_object_path(path: str) -> dict[str, str]:
    bucket, _, key = path.partition("/")
    return {"Bucket": bucket, "Key": key}


def create_s3_client(s3: Mapping[str, str]) -> ObjectStoreClient | None:
    """Create a client from Arrow S3FileSystem arguments, or return None if ``boto3`` is not installed."""
    if find_spec("boto3") is None:
        return None
    client_kwargs = {
        _CLIENT_ARGUMENTS[name]: value
        for name, value in s3.items()
        if name in _CLIENT_ARGUMENTS
    }
    if endpoint := s3.get("endpoint_override"):
        client_kwargs["endpoint_url"] = (
            endpoint
            if "://" in endpoint
            else f"{s3.get('scheme', 'https')}://{endpoint}"
        )
    return ObjectStoreClient(
        lambda: import_module("boto3").Session().client("s3", **client_kwargs)
    )


def split_into_parts(chunks: Iterable[bytes], max_part_bytes: int) -> Iterator[bytes]:
    """Rechunk a byte stream into one or more parts of at most ``max_part_bytes``.

    The part size grows gradually so that large files stay within the part count limit.
    """
    buffer, part_index = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        while len(buffer) > (
            part_size := min(
                max_part_bytes, INITIAL_PART_BYTES << part_index // PARTS_PER_DOUBLING
            )
        ):
            yield bytes(buffer[:part_size])
            del buffer[:part_size]
            part_index += 1
    yield bytes(buffer)


def split_range(
    first_key: str, last_key: str, until: str | None
) -> list[tuple[str, str | None]]:
    """Split the key range ``(last_key, until]`` based on where ``first_key`` and ``last_key`` diverge.

    The subranges cover the whole range for any key distribution. Large ones are split again in a later pass.
    """
    prefix_length = len(commonprefix([first_key, last_key]))
    split_points = {
        last_key[:length] + _MAX_UNICODE_CHAR for length in range(1, prefix_length + 1)
    }
    for position in range(
        max(prefix_length - 1, 0), min(prefix_length + 1, len(last_key))
    ):
        alphabet = (
            string.digits if last_key[position].isdigit() else string.ascii_letters[::2]
        )
        split_points |= {
            last_key[:position] + char + _MAX_UNICODE_CHAR for char in alphabet
        }
    boundaries = sorted(
        point
        for point in split_points
        if last_key < point and (until is None or point < until)
    )
    return list(zip([last_key, *boundaries], [*boundaries, until]))
