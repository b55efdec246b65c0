"""Column expressions shared by the operators."""

from tabstudy.functions.text import normalize_text, trim_spaces
from tabstudy.functions.hashing import hash32, hash_bucket
from tabstudy.functions.labels import binary_label

__all__ = ["normalize_text", "trim_spaces", "hash32", "hash_bucket", "binary_label"]
