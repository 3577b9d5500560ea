"""Export directories for external tools that read files directly from a path and are unaware of versioning."""

from collections.abc import Callable

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.versioned import VersionStore


def replace_export(folder: Folder, write: Callable[[str], None]) -> None:
    """Replace the top-level files in ``folder`` with those that ``write`` produces at the path passed to it.

    New files are staged and committed as a hidden version under ``_exports``, then swapped with the previous export's
    files, which move back to their own version directory. An interrupted swap is repaired by the next export. If the
    directory contains files not tracked by an export, it is left unchanged and ``FileExistsError`` is raised.
    """
    version_store = VersionStore(folder.child("_exports"))
    last_commit = version_store.current()
    file_versions = last_commit.notes["homes"] if last_commit else {}
    existing_files = folder.names()
    if not set(existing_files) <= file_versions.keys():
        raise FileExistsError(
            f"{folder.path} holds files that something else wrote, and is left as it is."
        )

    new_version = version_store.write(write)
    staging_folder = version_store.folder.child(new_version)
    new_files = staging_folder.names()
    old_file_versions = {name: file_versions[name] for name in existing_files}
    version_store.commit(
        [new_version], homes=old_file_versions | dict.fromkeys(new_files, new_version)
    )
    for name, old_version in old_file_versions.items():
        version_store.folder.child(old_version).create()
        folder.move(name, version_store.folder.child(old_version))
    for name in new_files:
        staging_folder.move(name, folder)
