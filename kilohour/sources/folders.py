"""Folder operations and atomic, versioned publishing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_DETAILS = "_details.json"
_MANIFESTS = "_manifests"
_VERSION_NAME = re.compile(r"\d{8}-[0-9a-f]{8}-.+")

# The last version this process wrote with `overwrite`, keyed by parent folder URI.
_OWN_VERSIONS: dict[str, Folder] = {}


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API. Intended for markers and small files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def create_until_exit(self) -> None:
        """Create the folder, which must not exist, and delete it when the application exits."""
        fs, path = self._create_new()
        fs.deleteOnExit(path)

    @contextmanager
    def created_for_block(self) -> Iterator[Folder]:
        """Create the folder, which must not exist, and delete it on context exit."""
        fs, path = self._create_new()
        try:
            yield self
        finally:
            fs.delete(path, True)

    def subfolders(self) -> list[Folder]:
        fs, path = self._locate()
        dir_entries = (entry for entry in fs.listStatus(path) if entry.isDirectory())
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in dir_entries)
        ]

    def read_file(self, name: str) -> bytes:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_file(self, name: str, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        fs, path = (self / temp_name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename_child(temp_name, name)

    def rename_child(self, old_name: str, new_name: str) -> None:
        fs, source = (self / old_name)._locate()
        _, target = (self / new_name)._locate()
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.path}")

    def _create_new(self) -> tuple[Any, Any]:
        fs, path = self._locate()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        return fs, path

    def _locate(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Version:
    """One published subfolder of a `VersionedFolder`."""

    folder: Folder

    @property
    def number(self) -> int:
        return int(self.folder.name.split("-", 2)[0])

    @property
    def tag(self) -> str:
        return self.folder.name.split("-", 2)[2]

    def details(self) -> dict[str, Any]:
        """Return the metadata recorded when this version was published."""
        return json.loads(self.folder.read_file(_DETAILS))


@dataclass(frozen=True)
class VersionedFolder:
    """A folder that stores each write as a new numbered subfolder. Assumes a single writer.

    A version is committed by its manifest, which is written last, so readers never see partial
    data and a failed write leaves existing versions intact. Each manifest lists the versions
    active at that commit, so finding them does not require scanning the version history.
    """

    folder: Folder

    def live(self, as_of: int | None = None) -> list[Version]:
        """Return the active (not superseded) versions, optionally as of a given version number."""
        version_number = self._last_number() if as_of is None else as_of
        if not version_number:
            return []
        names = json.loads((self.folder / _MANIFESTS).read_file(str(version_number)))
        return [Version(self.folder / name) for name in names]

    def latest(self, exclude_tag: str | None = None) -> Version:
        active_versions = [
            version for version in self.live() if version.tag != exclude_tag
        ]
        if not active_versions:
            raise FileNotFoundError(f"Nothing has been published in {self.folder.path}")
        return active_versions[-1]

    @contextmanager
    def publish(
        self,
        tag: str,
        metadata: Mapping[str, Any] | None = None,
        replacing: bool = False,
        retained_versions: Sequence[Version] = (),
    ) -> Iterator[Folder]:
        """Yield an empty folder and commit it as the next version if the block succeeds.

        With `replacing`, the new version supersedes all earlier ones except `retained_versions`.
        """
        last_number = self._last_number()
        version_folder = (
            self.folder / f"{last_number + 1:08d}-{uuid.uuid4().hex[:8]}-{tag}"
        )
        yield version_folder
        version_folder.write_file(_DETAILS, json.dumps(metadata or {}).encode())
        names = [
            v.folder.name
            for v in (retained_versions if replacing else self.live(last_number))
        ]
        manifest = json.dumps([*names, version_folder.name]).encode()
        (self.folder / _MANIFESTS).write_file(str(last_number + 1), manifest)

    @contextmanager
    def overwrite(self, tag: str, metadata: Mapping[str, Any]) -> Iterator[Folder]:
        """Publish a replacement version and delete the one from this process's last overwrite."""
        with self.publish(tag, metadata, replacing=True) as version_folder:
            yield version_folder
        previous_folder = _OWN_VERSIONS.get(self.folder.uri())
        _OWN_VERSIONS[self.folder.uri()] = version_folder
        if previous_folder is not None:
            fs, path = (self.folder / previous_folder.name)._locate()
            fs.delete(path, True)

    def _last_number(self) -> int:
        """Find the latest version number by binary search, as manifest numbers have no gaps."""

        def is_missing(version_number: int) -> bool:
            return not (self.folder / _MANIFESTS / str(version_number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def superseded_folders(root: Folder) -> list[str]:
    """List paths under `root` that a retention job can delete once no job reads or writes there.

    These are superseded versions of tables, staging folders, models and catalog tables, plus
    uncommitted folders left by failed writes.
    """
    active_folders = {version.folder for version in VersionedFolder(root).live()}
    stale_paths = []
    for child in root.subfolders():
        if not _VERSION_NAME.fullmatch(child.name):
            stale_paths += superseded_folders(child)
        elif child not in active_folders:
            stale_paths.append(child.path)
    return stale_paths
