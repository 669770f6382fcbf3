"""Column expressions for file names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_BYTES = 255

# Matches from the last period to the end, unless that period is the first or last character.
_EXTENSION_PATTERN = r"(?<!\A)\.[^.]+\z"


def file_extension(file_name: Column | str) -> Column:
    return F.regexp_extract(file_name, _EXTENSION_PATTERN, 0)


def stem(file_name: Column | str) -> Column:
    """Strip the file extension: a.png.tmp becomes a.png, and .hidden is unchanged."""
    return F.regexp_replace(file_name, _EXTENSION_PATTERN, "")


def url_extension(url: Column | str) -> Column:
    """Return the extension of a URL's last path segment, ignoring any query string or fragment."""
    return file_extension(
        F.substring_index(F.regexp_extract(url, r"\A[^?#]*", 0), "/", -1)
    )


def first_url(*url_columns: str) -> Column:
    """Return the first element of the first array that is neither null nor empty."""
    return F.get(
        F.coalesce(
            *(
                F.expr(f"if(size(`{column}`) > 0, `{column}`, NULL)")
                for column in url_columns
            )
        ),
        0,
    )


def is_valid_file_name(file_name: str) -> Column:
    """Check that a name is a valid single path component, which prevents path traversal."""
    name = F.col(file_name)
    return F.octet_length(name).between(1, MAX_NAME_BYTES) & ~name.rlike(
        r"[/\x00]|\A\.\.?\z"
    )
