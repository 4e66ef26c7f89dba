"""Media file paths and encodings as native column expressions.

Capture paths look like ``/captures/<node>/images|audio/<user>/<day>/<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorium.schemas import AUDIO_SUFFIXES, IMAGE_MIME, IMAGE_SUFFIXES


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def suffix(path: Column) -> Column:
    """Lower-cased text after the last ``.`` of the base name; null without a dot."""
    name = base_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def media_kind(path: Column) -> Column:
    """``image``, ``audio`` or null for files a producer ignores."""
    s = suffix(path)
    return F.when(s.isin(*IMAGE_SUFFIXES), F.lit("image")).when(s.isin(*AUDIO_SUFFIXES), F.lit("audio"))


def _folder(path: Column, levels_up: int) -> Column:
    """The folder ``levels_up`` steps above the file; null when the path has fewer folders."""
    parts = F.split(path, "/")
    n = F.size(parts)
    name = F.element_at(parts, F.greatest(n - levels_up, F.lit(1)))
    return F.when((n > levels_up) & (F.length(name) > 0), name)


def owner(path: Column) -> Column:
    """The user folder: the folder above the day folder."""
    return _folder(path, 2)


def day_folder(path: Column) -> Column:
    """The day folder as a date."""
    return F.try_to_date(_folder(path, 1), "yyyy-MM-dd")


def image_mime(sfx: Column) -> Column:
    expr = None
    for s, mime in IMAGE_MIME.items():
        expr = F.when(sfx == s, F.lit(mime)) if expr is None else expr.when(sfx == s, F.lit(mime))
    return expr


def data_url(mime: Column, content: Column) -> Column:
    """``data:<mime>;base64,<bytes>`` with standard padded base64 and no line breaks."""
    encoded = F.regexp_replace(F.base64(content), r"[\r\n]", "")
    return F.concat(F.lit("data:"), mime, F.lit(";base64,"), encoded)
