"""Built-in column expressions for parsing, validating and naming feed values."""
from stationflow.functions.measures import is_present, is_sentinel, is_valid, valid_or_null
from stationflow.functions.naming import folder_url, raw_file_name
from stationflow.functions.parsing import (
    decimal_text,
    flag_suffix,
    lenient_cast,
    lenient_double,
    lenient_int,
    token_at,
    tokenize,
)

__all__ = [
     "decimal_text", "flag_suffix", "folder_url", "is_present",
    "is_sentinel", "is_valid", "lenient_cast", "lenient_double",
    "lenient_int", "raw_file_name", "token_at", "tokenize", "valid_or_null",
]
