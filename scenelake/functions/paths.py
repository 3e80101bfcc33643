"""String expressions for storage paths. Paths are not trimmed, decoded or normalised, and nulls propagate."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Return the substring after the last '/', or the whole path if there is no '/'."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Return the substring before the last '/', or an empty string if there is no '/'."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def join_path(directory: str | Column, name: Column) -> Column:
    """Join `directory` and `name` with '/'."""
    return F.concat(F.lit(directory), F.lit("/"), name)


def swap_suffix(path: Column, suffix: str = ".tif") -> Column:
    """Replace the file extension, or append one if missing. A name's leading or trailing dot is not an extension."""
    suffix_length = F.length(F.substring_index(path, ".", -1)) + 1
    has_suffix = (suffix_length > 1) & (suffix_length < F.length(base_name(path)))
    return F.concat(
        F.when(has_suffix, F.left(path, F.length(path) - suffix_length)).otherwise(
            path
        ),
        F.lit(suffix),
    )


def output_name(path: Column) -> Column:
    """Return a delivered file's name in a flat output directory, or null if the path has no file name."""
    return F.when((path != "") & ~path.endswith("/"), base_name(swap_suffix(path)))


def matches_glob(name: Column, pattern: str) -> Column:
    """Return whether `name` matches a glob in Spark's reader syntax: ``*``, ``?``, ``[a-c]``, ``[!a]``, ``{a,b}``."""
    glob_to_regex = {"*": ".*", "?": ".", "{": "(?:", "}": ")", "[!": "[^"}
    regex_parts, brace_depth = [], 0
    for token in re.findall(r"\\.|\[!|.", pattern, re.DOTALL):
        brace_depth += (token == "{") - (token == "}")
        literal = re.escape(token) if token in ".$()|+" else token
        regex_parts.append(
            "|" if token == "," and brace_depth else glob_to_regex.get(token, literal)
        )
    return name.rlike(rf"(?s)\A{''.join(regex_parts)}\z")


def to_mount_path(path: Column) -> Column:
    """Convert a ``dbfs:`` URI to its ``/dbfs`` mount path."""
    return F.replace(path, F.lit("dbfs:"), F.lit("/dbfs"))
