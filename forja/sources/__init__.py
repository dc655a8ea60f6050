"""Readers, writers and the entity extraction interface."""

from forja.sources.readers import (
    records_to_frame, scan_catalog_partition, scan_csv, scan_day_partition, scan_json, scan_parquet,
)
from forja.sources.writers import (
    write_by_format, write_parquet, write_partitioned_by_day,
)

__all__ = [
    "records_to_frame", "scan_catalog_partition", "scan_csv", "scan_day_partition", "scan_json",
    "scan_parquet",
    "write_by_format", "write_parquet", "write_partitioned_by_day",
]
