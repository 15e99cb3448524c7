"""Fixed-layout text rendering of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_record(banner: str, fields: list[tuple[str, str, Column]]) -> Column:
    """A banner line, then one ``LABEL : value`` line per field, each ending in a newline.

    ``fields`` holds ``(label, java_format, value)``; NULL numbers print as 0 and
    NULL text as the empty string. Formats follow Java's ``Formatter`` (so
    ``%.2f`` rounds half up from the value's shortest decimal text).
    """
    template = banner + "\n" + "".join(f"{label} : {fmt}\n" for label, fmt, _ in fields)
    values = []
    for _, fmt, value in fields:
        if fmt == "%s":
            values.append(F.coalesce(value.cast("string"), F.lit("")))
        elif fmt.endswith("f"):
            values.append(F.coalesce(value.cast("string").cast("double"), F.lit(0.0)))
        else:
            values.append(F.coalesce(value.cast("bigint"), F.lit(0)))
    return F.format_string(template, *values)
