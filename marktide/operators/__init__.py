"""Relational building blocks: top-1 per key, upserts, as-of matching."""

from marktide.operators.asof import asof_join
from marktide.operators.dedupe import keep_first
from marktide.operators.upsert import merge_by_rank, upsert_null_safe, upsert_plain

__all__ = ["asof_join", "keep_first", "merge_by_rank", "upsert_null_safe", "upsert_plain"]
