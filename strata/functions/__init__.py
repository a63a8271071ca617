"""Column-level helpers: cleaning, strict parsing, document keys and masking.

Every helper returns a native Spark ``Column`` so that expressions stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from strata.functions.text import blank_to_null, clean, collapse_spaces, digits_only
from strata.functions.parse import (
    is_real_date,
    parse_date,
    parse_decimal,
    parse_int,
    parse_timestamp,
)
from strata.functions.docs import doc_key, doc_kind, doc_valid, phone_digits, all_same_char
from strata.functions.mask import mask_doc, mask_email

__all__ = [
    "blank_to_null",
    "clean",
    "collapse_spaces",
    "digits_only",
    "is_real_date",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "parse_timestamp",
    "doc_key",
    "doc_kind",
    "doc_valid",
    "phone_digits",
    "all_same_char",
    "mask_doc",
    "mask_email",
]
