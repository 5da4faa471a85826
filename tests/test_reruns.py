"""Tests for rerunning jobs on changed input or on the output of a previous run."""

from __future__ import annotations
from pathlib import Path

import pytest
from kilohour.sources.folders import Folder, VersionedFolder
from kilohour.sources.tables import Table


def test_live_version_lookup_does_not_scan_all_manifests(root, monkeypatch):
    manifest_dir = Path(root.path) / "_manifests"
    manifest_dir.mkdir(parents=True)
    for number in range(1, 2001):
        (manifest_dir / str(number)).write_text(f'["{number:08d}-0123abcd-full"]')
    original_exists, exists_calls = Folder.exists, []
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: exists_calls.append(folder) or original_exists(folder),
    )
    assert [version.number for version in VersionedFolder(root).live()] == [2000]
    assert len(exists_calls) < 25
