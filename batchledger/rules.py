"""Configuration of the inventory: stage names, folder conventions and keys.

Every rule that the operators apply to names and paths lives here, so that a
site with other conventions changes one object instead of the code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Run date used when none is given.
DEFAULT_AS_OF = _dt.date(2025, 6, 30)

# Processing stages, in report order.
STAGES = ("uploads", "developed", "cutouts")


@dataclass(frozen=True)
class Rules:
    """Naming and folder rules of the collection.

    containers
        Cloud container name -> stage.
    developed_folders
        A cloud developed file is kept only if one of its path segments is
        exactly one of these folders.
    processed_folders
        A cloud batch counts as processed when any of its paths has one of
        these segments (a zero-size marker object included).
    file_extensions
        Folder below a developed batch, or folder and subfolder -> the
        extensions of the files expected there.
    developed_key, cutout_key
        Top-level JSON key whose presence marks a sidecar of the current
        format for developed and cutout copies.
    archive_batch_pattern
        Strict name rule of a batch folder on an archive mount.
    """

    containers: tuple[tuple[str, str], ...] = (
        ("field-uploads", "uploads"),
        ("field-developed-images", "developed"),
        ("field-cutouts", "cutouts"),
    )
    # Folders that make a cloud developed file count (the developed folder list).
    developed_folders: tuple[str, ...] = ("images", "autosfm", "metadata", "meta_masks")
    # Folders whose presence marks a cloud batch as processed.
    processed_folders: tuple[str, ...] = ("autosfm", "metadata", "meta_masks")
    # Extensions expected in each folder below a developed batch.
    file_extensions: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("images", (".jpg",)),
        ("raw_images", (".arw", ".raw")),
        ("metadata", (".json",)),
        ("meta_masks/semantic_masks", (".png",)),
    )
    developed_key: str = "annotations"
    cutout_key: str = "validated"
    archive_batch_pattern: str = r"^[A-Z]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    # Listing size units and their factors in bytes.
    size_units: tuple[tuple[str, int], ...] = field(
        default=(("B", 1), ("KiB", 1024), ("MiB", 1024**2), ("GiB", 1024**3), ("TiB", 1024**4))
    )

    @property
    def container_stage(self) -> dict[str, str]:
        return dict(self.containers)
