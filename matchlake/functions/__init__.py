"""Column expressions: fingerprints, file-name parsing, JSON field access, caps and labels."""

from matchlake.functions.columns import (
    STRICT_JSON,
    cap_hit,
    crc32_hex,
    date_slice,
    with_event_fields,
    file_name,
    is_json_object,
    with_json_fields,
    parse_date,
    seq_bits,
    sha256_hex,
    side_label,
    strip_suffix,
)

__all__ = [
    "STRICT_JSON", "cap_hit", "crc32_hex", "date_slice", "with_event_fields", "file_name",
    "is_json_object", "with_json_fields", "parse_date", "seq_bits", "sha256_hex", "side_label", "strip_suffix",
]
