"""Bitmap pre-filter that avoids shuffling the text of documents an operation does not affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import tables

# Each page is one 4 KB Spark bitmap, so a filter takes at most 64 MB.
MAX_PAGES = 2**14

_PAGE_BITS = 2**15
_BITS_PER_ID = 32


class IdBitmapFilter:
    """A single-hash Bloom filter over ``doc_id`` values, broadcast to filter rows map-side.

    It has no false negatives, even for null ids, but its false positive rate is about 1 in 32, so
    an exact check must follow. Its size is capped: a very large set only raises that rate.
    Input rows must have a ``doc_id`` column and no columns named ``page`` or ``bits``.
    """

    def __init__(self, ids: DataFrame, max_pages: int = MAX_PAGES):
        ids = tables.stored(ids.select(tables.doc_id()), "sieved-ids")
        n_pages = min(ids.count() * _BITS_PER_ID // _PAGE_BITS + 1, max_pages)
        position_expr = f"pmod(xxhash64(bigint(doc_id)), {n_pages * _PAGE_BITS})"
        page_expr = f"{position_expr} div {_PAGE_BITS}"
        bit_expr = f"{position_expr} % {_PAGE_BITS}"
        self._pages = ids.groupBy(F.expr(f"{page_expr} AS page")).agg(
            F.expr(f"bitmap_construct_agg({bit_expr}) AS bits")
        )
        byte_expr = (
            f"int(conv(hex(substring(bits, int({bit_expr} div 8) + 1, 1)), 16, 10))"
        )
        self._is_marked = F.expr(
            f"page = {page_expr} AND getbit({byte_expr}, int({bit_expr} % 8)) = 1"
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id may be in the set, including false positives."""
        return df.join(F.broadcast(self._pages), self._is_marked, "left_semi")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, whose id is definitely not in the set."""
        return df.join(F.broadcast(self._pages), self._is_marked, "left_anti")
