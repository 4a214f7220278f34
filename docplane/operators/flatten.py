"""Flatten typed documents (structs and arrays) into underscore-joined text columns.

A typed collection is a DataFrame whose rows are documents: structs nest
objects and arrays hold lists. Flattening walks the schema once on the driver
and produces one projection, so the work is a single shuffle-free ``select``:

* a struct field ``a.b`` becomes column ``a_b`` (any depth; ``{}`` gives none);
* an array of scalars becomes one JSON text column;
* an array of structs becomes a *group*: its elements are numbered from 0
  (``items_0_sku``) or, for denormalization, turned straight into rows;
* an empty array of structs gives ``'[]'`` in a column named after it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.functions import text as S

NUMBERED = re.compile(r"^(.+)_([0-9]+)_(.+)$")


@dataclass
class GroupSpec:
    """An array of structs: its path, its SQL, and how to render each element's fields.

    ``suffixes`` holds ``(suffix, fn)`` where ``fn`` maps the SQL of one
    element to the SQL of that field's text.
    """

    name: str
    array_sql: str
    element: T.StructType
    suffixes: list[tuple[str, object]] = field(default_factory=list)

    @property
    def array(self) -> Column:
        return F.expr(self.array_sql)

    @property
    def inner(self) -> list[InnerGroup]:
        return inner_groups(self.element)


@dataclass
class InnerGroup:
    """Arrays of structs inside the elements of another array, at any depth.

    ``names`` and ``steps`` have one entry for each array on the way: its path in the
    element around it, and what maps the SQL of that element to the SQL of the array.
    """

    names: list[str]
    steps: list[object]
    suffixes: list[tuple[str, object]]

    def array_at(self, outer: str, place: str) -> str:
        """The array that lies in the elements numbered ``place`` (an array of positions)."""
        for i, step in enumerate(self.steps):
            outer = step(f"get({outer}, get({place}, {i}))")
        return outer

    def places(self, outer: str, filled: bool = True) -> str:
        """The places of all such arrays in a document that are filled, or else those that are empty."""

        def level(array: str, steps: list, place: str) -> str:
            x, i = S.fresh("x"), S.fresh("i")
            inner, here = steps[0](x), f"concat({place}, array({i}))"
            test = f"size({inner}) {'>' if filled else '='} 0"
            found = level(inner, steps[1:], here) if steps[1:] else f"CASE WHEN {test} THEN array({here}) ELSE array() END"
            return f"flatten(transform(coalesce({array}, array()), ({x}, {i}) -> {found}))"

        return level(outer, self.steps, "CAST(array() AS ARRAY<INT>)")

    def name_at(self, outer: str, place: list[int], sep: str = "_") -> str:
        return sep.join([outer, *(str(x) for pair in zip(place, self.names, strict=True) for x in pair)])


@dataclass
class FlatPlan:
    parents: list[tuple[str, Column]]
    groups: list[GroupSpec]


def _is_struct_array(dt: T.DataType) -> bool:
    return isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType)


def _join(prefix: str, name: str, sep: str) -> str:
    return f"{prefix}{sep}{name}" if prefix else name


def element_leaves(dt: T.StructType, prefix: str = "", sep: str = "_") -> list[tuple[str, object]]:
    """Leaf renderers of one array element: ``(suffix, fn(element_sql) -> text_sql)``."""
    out: list[tuple[str, object]] = []
    for f in dt.fields:
        name = _join(prefix, f.name, sep)
        fdt = f.dataType
        q = S.quote(f.name)
        if isinstance(fdt, T.StructType):
            for sub, fn in element_leaves(fdt, "", sep):
                out.append((_join(name, sub, sep), (lambda e, _fn=fn, _q=q: _fn(f"{e}.{_q}"))))
        elif _is_struct_array(fdt):
            continue  # its elements are an inner group
        elif isinstance(fdt, (T.ArrayType, T.MapType)):
            out.append((name, (lambda e, _q=q, _dt=fdt: S.text_or_null(f"{e}.{_q}", _dt, True))))
        else:
            out.append((name, (lambda e, _q=q, _dt=fdt: S.scalar_text(f"{e}.{_q}", _dt))))
    return out


def inner_groups(element: T.StructType, sep: str = "_") -> list[InnerGroup]:
    """The arrays of structs in an array's elements, and those in their elements."""

    def walk(dt: T.StructType, prefix: str, path) -> list[InnerGroup]:
        out = []
        for f in dt.fields:
            name, at = _join(prefix, f.name, sep), lambda e, _q=S.quote(f.name): f"{path(e)}.{_q}"
            if isinstance(f.dataType, T.StructType):
                out += walk(f.dataType, name, at)
            elif _is_struct_array(f.dataType):
                own = f.dataType.elementType
                out.append(InnerGroup([name], [at], element_leaves(own, "", sep)))
                out += [InnerGroup([name, *g.names], [at, *g.steps], g.suffixes) for g in inner_groups(own, sep)]
        return out

    return walk(element, "", lambda e: e)


def observed_places(df: DataFrame, group: GroupSpec, inner: InnerGroup, filled: bool = True) -> list[list[int]]:
    """The places at which some document has such an array, in order."""
    found = df.select(F.explode(F.expr(inner.places(group.array_sql, filled))).alias("place")).distinct().collect()
    return sorted(list(r["place"]) for r in found)


def plan_flatten(schema: T.StructType, sep: str = "_", prefix: str = "") -> FlatPlan:
    """Walk a document schema into parent leaf columns and struct-array groups."""
    parents: list[tuple[str, Column]] = []
    groups: list[GroupSpec] = []

    def walk(dt: T.StructType, base: str | None, pre: str) -> None:
        for f in dt.fields:
            col = S.quote(f.name) if base is None else f"{base}.{S.quote(f.name)}"
            name = _join(pre, f.name, sep)
            fdt = f.dataType
            if isinstance(fdt, T.StructType):
                walk(fdt, col, name)
            elif _is_struct_array(fdt):
                parents.append((name, F.expr(f"CASE WHEN size({col}) = 0 THEN '[]' END")))
                groups.append(GroupSpec(name, col, fdt.elementType, element_leaves(fdt.elementType, "", sep)))
            elif isinstance(fdt, (T.ArrayType, T.MapType)):
                parents.append((name, F.expr(S.text_or_null(col, fdt, True))))
            else:
                parents.append((name, F.expr(S.scalar_text(col, fdt))))

    walk(schema, None, prefix)
    return FlatPlan(parents, groups)


def dedupe_names(pairs: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
    """Keep the last column of each repeated path, like a dict update.

    Repeated paths come from keys such as ``a.b`` and ``a_b``. The later
    non-null value wins per row, matching later-key-wins on the documents.
    """
    order: list[str] = []
    by_name: dict[str, list[Column]] = {}
    for name, col in pairs:
        if name not in by_name:
            order.append(name)
            by_name[name] = []
        by_name[name].append(col)
    out = []
    for name in order:
        cols = by_name[name]
        out.append((name, cols[0] if len(cols) == 1 else F.coalesce(*reversed(cols))))
    return out


def group_sizes(df: DataFrame, plan: FlatPlan) -> dict[str, int]:
    """Largest array length of each group over the whole table (one aggregate)."""
    if not plan.groups:
        return {}
    aggs = [F.coalesce(F.max(F.size(g.array)), F.lit(0)).alias(f"g{i}") for i, g in enumerate(plan.groups)]
    row = df.agg(*aggs).first()
    return {g.name: max(int(row[f"g{i}"] or 0), 0) for i, g in enumerate(plan.groups)}


def flatten_wide(df: DataFrame, sizes: dict[str, int] | None = None, sep: str = "_") -> DataFrame:
    """One row per document with every leaf a text column; array elements numbered.

    ``sizes`` gives the number of positions per group (found with one aggregate
    when omitted). Positions beyond a document's array are NULL.
    """
    plan = plan_flatten(df.schema, sep)
    if sizes is None:
        sizes = group_sizes(df, plan)
    cols: list[tuple[str, Column]] = []
    group_by_name = {g.name: g for g in plan.groups}
    inner_columns = {g.name: _inner_columns(df, g, sep) for g in plan.groups}
    for name, col in plan.parents:
        cols.append((name, col))
        g = group_by_name.get(name)
        if g is not None:
            for i in range(sizes.get(g.name, 0)):
                elem = f"try_element_at({g.array_sql}, {i + 1})"
                for suffix, fn in g.suffixes:
                    cols.append((f"{g.name}{sep}{i}{sep}{suffix}", F.expr(fn(elem))))
            cols += inner_columns[g.name]
    cols = dedupe_names(cols)
    return df.select(*[c.alias(n) for n, c in cols])


def _inner_columns(df: DataFrame, group: GroupSpec, sep: str) -> list[tuple[str, Column]]:
    """Numbered columns for arrays inside the group's elements, as far as some document fills them."""
    cols = []
    for inner in group.inner:
        for place in observed_places(df, group, inner, filled=False):
            name = inner.name_at(group.name, place, sep)
            cols.append((name, F.expr(f"CASE WHEN size({inner.array_at(group.array_sql, f'array({', '.join(map(str, place))})')}) = 0 THEN '[]' END")))
        for place in observed_places(df, group, inner):
            name, array = inner.name_at(group.name, place, sep), inner.array_at(group.array_sql, f"array({', '.join(map(str, place))})")
            longest = df.agg(F.max(F.expr(f"size({array})"))).first()[0]
            cols += [(f"{name}{sep}{i}{sep}{suffix}", F.expr(fn(f"get({array}, {i})"))) for i in range(longest) for suffix, fn in inner.suffixes]
    return cols


def flatten_objects(df: DataFrame, sep: str = "_", prefix: str = "", keep_arrays: bool = False) -> DataFrame:
    """Struct fields become ``parent_child`` text columns; arrays are left out unless asked."""
    plan = plan_flatten(df.schema, sep, prefix)
    array_names = _array_paths(df.schema, sep, prefix)
    cols = [(n, c) for n, c in plan.parents if keep_arrays or n not in array_names]
    cols = dedupe_names(cols)
    return df.select(*[c.alias(n) for n, c in cols])


def _array_paths(schema: T.StructType, sep: str, prefix: str) -> set[str]:
    def walk(dt: T.StructType, pre: str) -> set[str]:
        found: set[str] = set()
        for f in dt.fields:
            n = _join(pre, f.name, sep)
            if isinstance(f.dataType, T.StructType):
                found |= walk(f.dataType, n)
            elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
                found.add(n)
        return found

    return walk(schema, prefix)


def stringify_scalars(df: DataFrame, sep: str = "_") -> DataFrame:
    """Top-level scalars and scalar fields of objects as exporter text; arrays left out."""
    return flatten_objects(df, sep=sep, keep_arrays=False)


def encode_scalar_arrays(df: DataFrame, columns: list[str], key: str = "_id") -> DataFrame:
    """Arrays of scalars as one JSON text value each (NULL array stays NULL)."""
    out = [F.col(S.quote(key))]
    for name in columns:
        dt = df.schema[name].dataType
        out.append(F.expr(S.text_or_null(S.quote(name), dt, True)).alias(name))
    return df.select(*out)


def export_simple(df: DataFrame) -> DataFrame:
    """Simple route: one row per document, scalars as text, containers as Python literals."""
    cols = []
    for f in df.schema.fields:
        q = S.quote(f.name)
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.expr(S.text_or_null(q, f.dataType, False)).alias(f.name))
        else:
            cols.append(F.expr(S.scalar_text(q, f.dataType)).alias(f.name))
    return df.select(*cols)


def is_nested_typed(schema: T.StructType) -> Column:
    """True when some top-level value is a non-empty object or an array holding an object."""
    tests = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            tests.append(c.isNotNull())
        elif isinstance(f.dataType, T.MapType):
            tests.append(F.coalesce(F.size(c) > 0, F.lit(False)))
        elif _is_struct_array(f.dataType):
            tests.append(F.coalesce(F.exists(c, lambda e: e.isNotNull()), F.lit(False)))
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
