"""Streaming reader and writer for WARC 1.1 files on any file system that PyArrow supports."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

from pyarrow import fs

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field (allowed by the WARC standard) that holds the id of the captured page.
PAGE_ID = "Page-ID"
# Use the fastest compression level; the highest makes text only about 10% smaller.
GZIP_LEVEL = 1

_WARCINFO_BLOCK = b"software: oleometer\r\nformat: WARC File Format 1.1\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header fields and a content block."""

    fields: Sequence[tuple[str, str]]
    block: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a field, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header (empty if absent) and payload."""
        is_http = (self.get("Content-Type") or "").startswith("application/http")
        blank_line = re.search(rb"\r?\n\r?\n", self.block) if is_http else None
        header_end = blank_line.end() if blank_line else 0
        return self.block[:header_end], self.block[header_end:]

    def renewed(self, fields: dict[str, str | None]) -> "Record":
        """Return a copy with `fields` set (or removed, if None) and the block length and digest recomputed."""
        fields = {
            **fields,
            "WARC-Block-Digest": labelled_digest(self.block),
            "Content-Length": str(len(self.block)),
        }
        replaced_names = {name.lower() for name in fields}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in replaced_names
        ]
        return Record(
            unchanged_fields
            + [field for field in fields.items() if field[1] is not None],
            self.block,
        )


def new_record(fields: dict[str, str | None], block: bytes) -> Record:
    """Create a record from the fields that are not None, adding the block length and digest."""
    return Record([], block).renewed(fields)


def record_id(*place: object) -> str:
    """Derive a deterministic id from a record's location, so retries and other tasks can reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(place)).urn}>"


def label(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC field value, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(digest).decode()


def labelled_digest(content: bytes) -> str:
    return label(hashlib.sha1(content).digest())


def hex_digest(field_value: str | None) -> str | None:
    """Return a field's SHA-1 digest as lowercase hex, or None if it has no valid SHA-1 digest."""
    if match := re.fullmatch(
        r"sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", (field_value or "").lower()
    ):
        return match[1] or base64.b32decode(match[2], casefold=True).hex()
    return None


def read_file(path: str) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file. Raise an error if it is corrupt or truncated."""
    filesystem, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(filesystem.open_input_stream(fs_path), 1 << 20) as stream:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {line[:40]!r} where a WARC record should start"
                )
            fields = _read_fields(stream)
            length = Record(fields, b"").get("Content-Length")
            if length is None or len(block := stream.read(int(length))) < int(length):
                raise ValueError(f"{path} ends within a record")
            yield Record(fields, block)


def write_files(
    records: Iterable[Record], output_dir: str, prefix: str, file_bytes: int
) -> Iterator[str]:
    """Write gzipped WARC files of about `file_bytes`, each starting with a warcinfo record, and yield their names.

    Each file is written to a temporary path and renamed once complete. The final name includes a content hash, so a
    retried task either rewrites an identical file or writes one with a different name.
    """
    filesystem, fs_path = _resolve_filesystem(output_dir)
    records = iter(records)
    for first_record in records:
        filesystem.create_dir(fs_path)
        temp_path = f"{fs_path}/.{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha1()
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(_gzip_member(_warcinfo_record(first_record)))
            for record in chain([first_record], records):
                stream.write(member := _gzip_member(record))
                content_hash.update(member)
                if stream.tell() >= file_bytes:
                    break
        name = f"{prefix}-{content_hash.hexdigest()[:16]}.warc.gz"
        filesystem.move(temp_path, f"{fs_path}/{name}")
        yield name


def _read_fields(stream: io.BufferedReader) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            line = f"{':'.join(fields.pop())} {line.strip()}"
        name, _, value = line.partition(":")
        fields.append((name, value.strip()))
    return fields


def _warcinfo_record(first_record: Record) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id("warcinfo", first_record.get("WARC-Record-ID")),
        "WARC-Date": first_record.get("WARC-Date"),
        "Content-Type": "application/warc-fields",
    }
    return new_record(fields, _WARCINFO_BLOCK)


def _gzip_member(record: Record) -> bytes:
    header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in record.fields)
        + "\r\n"
    )
    return zlib.compress(
        header.encode() + record.block + b"\r\n\r\n",
        GZIP_LEVEL,
        wbits=16 + zlib.MAX_WBITS,
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (scheme-qualified, unescaped, `s3a:` for S3) to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
