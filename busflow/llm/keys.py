"""Column helpers: keys that follow a document through shuffles, and named values inside an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key(doc_id: Column, text: Column) -> Column:
    """A 128-bit key of a document's id and text.

    It depends on values alone, so a task that runs again after a lost executor
    makes the same keys.  Rows equal in id and text share a key and so a result;
    null ids and null texts have keys too.
    """
    return F.unhex(F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("-")), F.lit(":"), F.coalesce(text, F.lit("")))))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it.

    The planner may copy a column's expression to each place that reads it; inside a
    function over array elements that would repeat the work for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
