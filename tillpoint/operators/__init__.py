"""Table-agnostic DataFrame operators."""

from tillpoint.operators.as_of import as_of_join, with_periods
from tillpoint.operators.checks import (
    CheckFailed,
    check_not_null,
    check_relationship,
    check_unique,
    count_unmatched,
    raise_if_failed,
)
from tillpoint.operators.components import connected_components
from tillpoint.operators.digest import rows_differing, table_digest
from tillpoint.operators.latest import first_per_key, latest_per_key
from tillpoint.operators.median import median_per_group
from tillpoint.operators.merge import insert_if_absent, merge_changes, row_changes, upsert_if_newer
from tillpoint.operators.prefix import running_max_before
from tillpoint.operators.profile import duplicate_key_count, null_profile
from tillpoint.operators.ranking import preview, top_n
from tillpoint.operators.rules import Rule, filter_valid, first_failing_rule
from tillpoint.operators.spread import hot_keys, left_join_spread

__all__ = [
    "CheckFailed",
    "Rule",
    "as_of_join",
    "check_not_null",
    "check_relationship",
    "check_unique",
    "connected_components",
    "count_unmatched",
    "duplicate_key_count",
    "filter_valid",
    "first_per_key",
    "first_failing_rule",
    "hot_keys",
    "insert_if_absent",
    "latest_per_key",
    "left_join_spread",
    "median_per_group",
    "merge_changes",
    "null_profile",
    "preview",
    "raise_if_failed",
    "row_changes",
    "rows_differing",
    "running_max_before",
    "table_digest",
    "top_n",
    "upsert_if_newer",
    "with_periods",
]
