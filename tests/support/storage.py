"""Helpers that deliberately corrupt files to verify that a job does not read them."""

from pathlib import Path

from wattledger.sources.tables import Table
from wattledger.sources.warehouse import Warehouse


def corrupt_other_days(warehouse: Warehouse, table: Table, *days) -> int:
    """Corrupt the table's files outside the given day partitions and return the number of files corrupted."""
    preserved_partitions = {f"{table.day}={day}" for day in days}
    all_files = Path(warehouse.root.path, table.name).rglob("*.parquet")
    files_to_corrupt = [
        file for file in all_files if file.parent.name not in preserved_partitions
    ]
    for file in files_to_corrupt:
        file.write_bytes(b"?" * file.stat().st_size)
    return len(files_to_corrupt)


def corrupt_data_pages(path: Path) -> None:
    """Corrupt a Parquet file's data pages, leaving the footer intact so a scan can still skip its row groups."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + b"?" * (footer_offset - 4) + content[footer_offset:])
