"""Atomic commits and numbered version folders.

Each write goes to a hidden staging folder that is renamed into place on completion. This requires
a single writer at a time and a file system with atomic renames.
"""

import re
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from shoptrail.folders import Folder, ManagedFolder

PathWriter = Callable[[str], None]

FULL_SNAPSHOT_START = 0

_WRITE_NAME_PATTERN = r"[\w.-]+"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d+)-(?:(full)|changes|since(\d+))-({_WRITE_NAME_PATTERN})"
)


def resolve_write_name(name: str | None) -> str:
    """Validate and return ``name`` for use in a folder name, or generate a random one if None."""
    if name is None:
        return uuid.uuid4().hex
    if not re.fullmatch(_WRITE_NAME_PATTERN, name):
        raise ValueError(
            f"{name!r} may hold only letters, digits, dots, dashes and underscores."
        )
    return name


def commit(parent: Folder, name: str, write_fn: PathWriter) -> ManagedFolder:
    """Run ``write_fn`` on a staging path and rename it to ``parent / name`` on success."""
    staging = ManagedFolder(parent, "_staging")
    try:
        write_fn(staging.path)
    except Exception:
        staging.remove()
        raise
    staging.rename_to(parent / name)
    return staging


class Version(NamedTuple):
    """A write that supersedes the versions from ``first`` up to its own ``number``."""

    number: int
    first: int
    name: str


class VersionStore:
    """Manages the versions in a folder. Only versions written by this instance are ever deleted."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._own: dict[Version, tuple[float, ManagedFolder]] = {}

    def all(self) -> list[Version]:
        """List all stored versions, oldest first."""
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Version(
                int(number), FULL_SNAPSHOT_START if full else int(since or number), name
            )
            for number, full, since, name in (match.groups() for match in matches)
        ]

    def current(self) -> list[Version]:
        """List the versions that have not been superseded, oldest first."""
        active: list[Version] = []
        for version in reversed(self.all()):
            if not active or version.number < active[-1].first:
                active.append(version)
        return active[::-1]

    def superseded(self) -> list[Folder]:
        """List the folders of superseded versions, which new readers no longer need."""
        return [
            self.folder_of(v) for v in sorted(set(self.all()) - set(self.current()))
        ]

    def folder_of(self, version: Version) -> Folder:
        """Return the folder that stores ``version``."""
        kinds = {FULL_SNAPSHOT_START: "full", version.number: "changes"}
        kind = kinds.get(version.first, f"since{version.first}")
        return self._folder / f"{version.number:010d}-{kind}-{version.name}"

    def add(
        self, write_fn: PathWriter, name: str | None = None, first: int | None = None
    ) -> Version:
        """Commit a new version, superseding those from ``first`` onward if it is given."""
        versions = self.all()
        number = versions[-1].number + 1 if versions else 1
        version = Version(
            number, number if first is None else first, resolve_write_name(name)
        )
        folder = commit(self._folder, self.folder_of(version).name, write_fn)
        self._own[version] = (time.monotonic(), folder)
        return version

    def worth_merging(
        self, versions: Sequence[Version], total_size: int
    ) -> list[Version]:
        """Select trailing versions to compact, each no larger than its successors plus ``total_size``.

        This size-tiered policy keeps both the version count and the rewrites per row logarithmic.
        """
        selected = []
        for version in reversed(versions):
            if (version_size := self.folder_of(version).size()) > total_size:
                break
            selected.append(version)
            total_size += version_size
        return selected[::-1]

    def expire(self, grace: timedelta) -> None:
        """Delete versions written by this instance that were superseded at least ``grace`` ago."""
        cutoff = time.monotonic() - grace.total_seconds()
        old_versions = [
            version
            for version, (committed_at, _) in self._own.items()
            if committed_at <= cutoff
        ]
        for version in old_versions:
            if any(
                later.first <= version.number < later.number for later in old_versions
            ):
                self._own.pop(version)[1].remove()
