"""Column expressions shared by the readers and operators."""

from colisten.functions.text import (
    CONTROL_CHARS,
    int32_or_null,
    name_key,
    replace_commas_expr,
    trim_control,
)

__all__ = ["CONTROL_CHARS", "int32_or_null", "name_key", "replace_commas_expr", "trim_control"]
