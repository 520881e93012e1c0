"""Clean up files superseded by a transaction.

The library only deletes files written by the current process. Deleting any other file is up to its
owner: the file is passed to the owner's ``dispose`` callback, or otherwise moved intact to a folder
that the table's readers ignore.
"""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from ebbline.sources.files import HadoopFileSystem

SUPERSEDED_FOLDER = "_superseded"

# Spark includes the same UUID in the name of every file produced by a write.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

_owned_write_ids: set[str] = set()
_owned_folders: set[str] = set()


def register_owned_files(file_names: Iterable[str]) -> None:
    """Mark these files, and all others with the same write IDs, as created by this process."""
    _owned_write_ids.update(
        match[1] for match in map(_WRITE_ID_PATTERN.match, file_names) if match
    )


def register_owned_folder(folder: str) -> None:
    """Mark a partition folder as created by this process."""
    _owned_folders.add(folder)


def _is_owned_file(name: str) -> bool:
    return bool(match := _WRITE_ID_PATTERN.match(name)) and match[1] in _owned_write_ids


@dataclass(frozen=True)
class FileDisposer:
    """Removes superseded files from tables. ``dispose`` is the owner's callback and receives a file URI."""

    files: HadoopFileSystem
    dispose: Callable[[str], None] | None = None

    def retire(
        self, folder: str, file_names: Collection[str], superseded_folder: str
    ) -> None:
        """Remove only the given files from ``folder``, skipping any that are already gone."""
        existing_files = self._present(folder, file_names)
        self.files.delete_files(folder, list(filter(_is_owned_file, existing_files)))
        unowned_files = [name for name in existing_files if not _is_owned_file(name)]
        if unowned_files and self.dispose:
            for name in unowned_files:
                self.dispose(f"{folder}/{name}")
            unowned_files = self._present(folder, unowned_files)
        self.files.move_into(folder, unowned_files, superseded_folder)
        if folder in _owned_folders and self.files.delete_if_empty(folder):
            _owned_folders.discard(folder)

    def _present(self, folder: str, file_names: Collection[str]) -> list[str]:
        return sorted(set(file_names).intersection(self.files.names(folder)))
