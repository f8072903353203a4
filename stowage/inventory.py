"""The inventory bundle: five DataFrames that together describe the fleet."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Inventory:
    """An immutable snapshot of the fleet.

    ``files`` (file_id, file_type, size), ``disks`` (disk_id, company, speed,
    free_space, cost), ``rams`` (ram_id, company, size), ``placements``
    (file_id, disk_id) and ``attachments`` (ram_id, disk_id).  Writes return a
    new Inventory; keeping the old one is the rollback.
    """

    files: DataFrame
    disks: DataFrame
    rams: DataFrame
    placements: DataFrame
    attachments: DataFrame

    def with_(self, **changes: DataFrame) -> "Inventory":
        return replace(self, **changes)

    def tables(self) -> dict[str, DataFrame]:
        """The five tables under their stored names."""
        return {
            "stored_files": self.files,
            "disks": self.disks,
            "ram_modules": self.rams,
            "file_placements": self.placements,
            "ram_attachments": self.attachments,
        }

    @staticmethod
    def from_tables(tables: dict[str, DataFrame]) -> "Inventory":
        return Inventory(
            files=tables["stored_files"],
            disks=tables["disks"],
            rams=tables["ram_modules"],
            placements=tables["file_placements"],
            attachments=tables["ram_attachments"],
        )
