"""Decoding integer codes into report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_label(c: Column | str, mapping: dict[int, str], default: str | None) -> Column:
    """Label of a code; NULL and unknown codes get ``default``."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(F.lit(default))


def map_label(c: Column | str, mapping: dict[int, str]) -> Column:
    """Label of a code; unknown codes and NULL become NULL."""
    return case_label(c, mapping, None)


def label_or_code(c: Column | str, mapping: dict[int, str], suffix: str = "") -> Column:
    """Label of a code, else the code as text plus ``suffix``; NULL stays NULL."""
    c = _col(c)
    return F.coalesce(map_label(c, mapping), F.concat(c.cast("string"), F.lit(suffix)))


def normalized_text(c: Column | str) -> Column:
    """Trim white space, collapse inner runs to one space, lower-case, read ё as е."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.replace(F.lower(t), F.lit("ё"), F.lit("е"))
