"""Reading sources and writing sinks: extracts, landing, replace, compaction, audit."""

from tillpoint.sources.audit import AUDIT_SCHEMA, audited_load
from tillpoint.sources.blocks import key_block, merge_touched_blocks
from tillpoint.sources.control import next_control
from tillpoint.sources.extract import full_extract, incremental_extract, map_columns, read_jdbc
from tillpoint.sources.landing import compact_table, land_partition, landing_path, new_file_count, replace_table
from tillpoint.sources.tables import read_flat_file, read_or_empty, read_table

__all__ = [
    "AUDIT_SCHEMA",
    "audited_load",
    "compact_table",
    "full_extract",
    "incremental_extract",
    "key_block",
    "land_partition",
    "landing_path",
    "map_columns",
    "merge_touched_blocks",
    "new_file_count",
    "next_control",
    "read_flat_file",
    "read_jdbc",
    "read_or_empty",
    "read_table",
    "replace_table",
]
