"""DataFrame steps shared by the layer jobs."""
from registrolake.operators.layout import (
    apply_layout, check_raw_lines, decode_latin1, member_width_failures, read_delimited,
    split_delimited,
)
from registrolake.operators.relational import (
    COMPANY_REQUIRED, PARTNER_REQUIRED, anti_join_null_safe, any_foreign, attach_partners,
    count_partners, dedup_keep_first, fill_defaults, first_missing_field, group_by_company,
    partner_summary, project_columns, require_fields, required_field_rejects,
)

__all__ = [
    "COMPANY_REQUIRED", "PARTNER_REQUIRED", "anti_join_null_safe", "any_foreign",
    "apply_layout", "attach_partners", "check_raw_lines", "count_partners", "decode_latin1",
    "dedup_keep_first", "fill_defaults", "first_missing_field",
    "group_by_company", "member_width_failures", "partner_summary",
    "project_columns", "read_delimited", "require_fields", "required_field_rejects", "split_delimited",
]
