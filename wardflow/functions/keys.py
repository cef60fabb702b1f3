"""Warehouse key builders.

Keys are text so that ids from several source systems can share a column:
``5~42`` is id 42 of source 5.  Concatenation treats NULL as empty text, so a
NULL id gives the bare prefix ``5~`` rather than a NULL key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.text import norm


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def source_key(prefix: str, id_col: Column | str) -> Column:
    """``prefix`` followed by the decimal text of the id; NULL id -> prefix."""
    return F.concat(F.lit(prefix), _text(id_col))


def composite_key(*parts: Column | str, sep: str = "|") -> Column:
    """Parts joined by ``sep``; NULL parts become empty text.

    Dates render as ISO ``yyyy-MM-dd`` text.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_text(p))
    return F.concat(*pieces)


def bed_key(room: Column | str, bed: Column | str) -> Column:
    """Normalised ``ROOM|BED`` text used to match census rows to rooms."""
    room = F.col(room) if isinstance(room, str) else room
    bed = F.col(bed) if isinstance(bed, str) else bed
    return norm(F.concat(room, F.lit("|"), bed))
