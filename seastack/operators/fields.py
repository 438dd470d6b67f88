"""Keeping or removing fields of nested columns by name, at any depth."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class UnknownFields(ValueError):
    """None of the requested fields exists."""


def field_names(kind: T.DataType) -> set[str]:
    """The names of all fields within a type."""
    if isinstance(kind, T.ArrayType):
        return field_names(kind.elementType)
    if isinstance(kind, T.StructType):
        return set(kind.names).union(*(field_names(f.dataType) for f in kind))
    return set()


def known_fields(names: Collection[str], kind: T.DataType, purpose: str) -> set[str]:
    """The names that exist; warns of the others, and raises UnknownFields if none does."""
    present = field_names(kind)
    known, unknown = set(names) & present, sorted(set(names) - present)
    if unknown:
        message = f"unknown fields to {purpose}: {', '.join(unknown)}; known are {', '.join(sorted(present))}"
        if not known:
            raise UnknownFields(message)
        log.warning(message)
    return known


def _kept(column: Column, kind: T.DataType, include: set[str], exclude: set[str], whole: bool) -> Column | None:
    """What is left of a column, or None; `whole` tells that it lies inside an included field."""
    if whole and not field_names(kind) & exclude:
        return column
    if isinstance(kind, T.ArrayType):
        if _kept(column, kind.elementType, include, exclude, whole) is None:
            return None
        return F.transform(column, lambda item: _kept(item, kind.elementType, include, exclude, whole))
    if not isinstance(kind, T.StructType):
        return column if whole else None
    fields = []
    for field in kind:
        if field.name not in exclude:
            child = _kept(column[field.name], field.dataType, include, exclude, whole or field.name in include)
            if child is not None:
                fields.append(child.alias(field.name))
    return F.when(column.isNotNull(), F.struct(*fields)) if fields else None


def project(column: Column, kind: T.DataType, include: Collection[str] = (), exclude: Collection[str] = ()) -> Column:
    """Rebuild a nested column of type `kind` from the fields asked for.

    An included field keeps all that lies within it and the path to it; an excluded one goes
    wherever it appears, also inside included ones. Without `include`, all fields are included.
    The result is decided by the type alone, so the rows are only rebuilt, never walked. It is null
    if nothing is left.
    """
    include, exclude = known_fields(include, kind, "include"), known_fields(exclude, kind, "exclude")
    left = _kept(column, kind, include, exclude, whole=not include)
    return F.lit(None).cast("struct<>") if left is None else left
