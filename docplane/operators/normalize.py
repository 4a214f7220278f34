"""Turn a typed collection into one flat, all-string table.

Routing follows the sample rule: a collection takes the *nested* route when
more than 10% of its first ``sample`` documents (in ``order_by`` order) hold
nested data; otherwise the *simple* route writes one row per document with
containers as Python literals. The nested route flattens objects and stacks
the elements of object arrays into rows (see :mod:`docplane.operators.denormalize`).

Only two small results reach the driver: the routing counts and the largest
length of each object array (which decides which groups exist).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docplane.functions import text as S
from docplane.sources.storage import shared_dir, spread
from docplane.operators.denormalize import StackGroup, blank_sql, groups_from_columns, name_groups, stack
from docplane.operators.flatten import GroupSpec, InnerGroup, dedupe_names, export_simple, group_sizes, is_nested_typed, observed_places, plan_flatten


@dataclass
class Route:
    has_nested: bool
    total_docs: int
    nested_count: int
    sample_size: int


def route_typed(df: DataFrame, order_by: str | None = "_id", sample: int = 100, threshold_pct: float = 10.0) -> Route:
    """Decide the route on the first ``sample`` documents by ``order_by``.

    The sample is a top-k (``TakeOrderedAndProject``: a partial top-k per
    partition, then one merge), so it does not sort the collection.
    """
    flag = is_nested_typed(df.schema).alias("nested")
    total = df.count()
    if total == 0:
        return Route(False, 0, 0, 0)
    head = df.orderBy(F.col(f"`{order_by}`").asc_nulls_last()) if order_by else df
    picked = head.select(flag).limit(sample)
    row = picked.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("nested")).alias("k")).first()
    n, k = int(row["n"]), int(row["k"])
    return Route(100.0 * k / n > threshold_pct if n else False, total, k, n)


def denormalize_typed(df: DataFrame, sizes: dict[str, int] | None = None, sep: str = "_", lineage: bool = False) -> DataFrame:
    """Nested route for typed documents: flatten, then stack array elements into rows.

    Object arrays become groups only if some document has a non-empty one.
    Column names that merely look numbered (``line_1_text``) form groups too,
    as they do in a flattened table.
    """
    plan = plan_flatten(df.schema, sep)
    if sizes is None:
        sizes = group_sizes(df, plan)
    parents = dedupe_names(plan.parents)
    groups: list[StackGroup] = []
    for g in plan.groups:
        if sizes.get(g.name, 0) <= 0:
            continue
        # an empty array in an element is one of the element's own values
        empty = [
            (inner.names[0], lambda e, _at=inner.steps[0]: f"CASE WHEN size({_at(e)}) = 0 THEN '[]' END")
            for inner in g.inner
            if len(inner.names) == 1 and observed_places(df, g, inner, filled=False)
        ]
        suffix_fns = dedupe_fns(g.suffixes + empty)
        groups.append(StackGroup(g.name, [s for s, _ in suffix_fns], F.expr(_rendered(g.array_sql, suffix_fns))))
        groups += [_inner_group(df, g, inner, sep) for inner in g.inner if observed_places(df, g, inner)]
    numbered = [n for n, _ in parents if n in _numbered_names([p for p, _ in parents])]
    if numbered:
        cols = dict(parents)
        groups += groups_from_columns(cols, numbered)
        parents = [(n, c) for n, c in parents if n not in numbered]
    return stack(df, parents, groups, lineage=lineage)


def _rendered(array: str, suffix_fns) -> str:
    e = S.fresh("e")
    return f"transform({array}, {e} -> named_struct({', '.join(f'{S.lit(s)}, {fn(e)}' for s, fn in suffix_fns)}))"


def _inner_group(df: DataFrame, group: GroupSpec, inner: InnerGroup, sep: str) -> StackGroup:
    """One group for each place at which some document has elements, as one expression over the places."""
    places, deeper = observed_places(df, group, inner), [x for x in group.inner if x.names[:-1] == inner.names]
    empty = [
        (x.names[-1], lambda e, _at=x.steps[-1]: f"CASE WHEN size({_at(e)}) = 0 THEN '[]' END") for x in deeper if observed_places(df, group, x, filled=False)
    ]
    suffix_fns, p = dedupe_fns(inner.suffixes + empty), S.fresh("p")
    array = _rendered(inner.array_at(group.array_sql, p), suffix_fns)
    each = f"transform(from_json({S.lit(json.dumps(places))}, 'array<array<int>>'), {p} -> {array})"
    return StackGroup(group.name, [s for s, _ in suffix_fns], F.expr(each), [inner.name_at(group.name, x, sep) for x in places])


def kept_elements(df: DataFrame, group: str, sep: str = "_") -> Column:
    """Number of elements of object array ``group`` that the nested route keeps, per document.

    An element is kept when some rendered field is non-NULL and not blank, the
    same rule the stacking applies; nothing is exploded.
    """
    plan = plan_flatten(df.schema, sep)
    g = next(g for g in plan.groups if g.name == group)
    e = S.fresh("e")
    tests = " OR ".join(f"NOT {blank_sql(fn(e))}" for _, fn in dedupe_fns(g.suffixes)) or "false"
    return F.expr(f"coalesce(size(filter({g.array_sql}, {e} -> {tests})), 0)")


def dedupe_fns(pairs):
    order, by = [], {}
    for s, fn in pairs:
        if s not in by:
            order.append(s)
            by[s] = []
        by[s].append(fn)
    out = []
    for s in order:
        fns = by[s]
        if len(fns) == 1:
            out.append((s, fns[0]))
        else:
            out.append((s, lambda e, _fns=fns: "coalesce(" + ", ".join(f(e) for f in reversed(_fns)) + ")"))
    return out


def _numbered_names(names: list[str]) -> set[str]:
    out = set()
    for by_index in name_groups(names).values():
        for cols in by_index.values():
            out |= set(cols.values())
    return out


def normalize_typed(df: DataFrame, route: Route | None = None, order_by: str | None = "_id") -> tuple[DataFrame, Route]:
    """The exported table of a typed collection, and the route taken."""
    if route is None:
        route = route_typed(df, order_by)
    if route.has_nested:
        return denormalize_typed(spread(df, route.total_docs)), route
    return export_simple(spread(df, route.total_docs)), route



# ------------------------------------------------------------ raw documents

class CollectionError(Exception):
    """A collection that cannot be exported (the others still can)."""


def route_documents(docs: DataFrame, order_by: str = "line_id", sample: int = 100, threshold_pct: float = 10.0) -> Route:
    """Route parsed dump documents on the first ``sample`` by ``order_by`` (a top-k)."""
    from docplane.operators.documents import is_nested

    total = docs.count()
    if total == 0:
        return Route(False, 0, 0, 0)
    picked = docs.orderBy(F.col(order_by)).limit(sample).select(is_nested(F.col("v")).alias("nested"))
    row = picked.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("nested")).alias("k")).first()
    n, k = int(row["n"]), int(row["k"])
    return Route(100.0 * k / n > threshold_pct if n else False, total, k, n)


def path_catalog(flat: DataFrame, order_by: str = "line_id") -> list[str]:
    """Distinct leaf paths in order of first appearance (one aggregate; only names reach the driver)."""
    paths = flat.select(F.col(order_by).alias("o"), F.inline("leaves")).groupBy("path").agg(
        F.min(F.struct(F.col("o"), F.col("ord"))).alias("first")
    )
    return [r["path"] for r in paths.orderBy("first").collect()]


def top_level_keys(docs: DataFrame, order_by: str = "line_id") -> list[str]:
    """Union of top-level keys in order of first appearance in the document text."""
    keys = docs.select(F.col(order_by).alias("o"), F.posexplode(F.json_object_keys(F.col("text"))).alias("pos", "key"))
    first = keys.groupBy("key").agg(F.min(F.struct("o", "pos")).alias("first"))
    return [r["key"] for r in first.orderBy("first").collect()]


def simple_documents(docs: DataFrame, order_by: str = "line_id", keys: list[str] | None = None) -> DataFrame:
    """Simple route for dump documents: one row per document, one text column per top-level key."""
    from docplane.operators.documents import sql_map, top_level_text_sql

    if keys is None:
        keys = top_level_keys(docs, order_by)
    if not keys:
        return docs.select(F.lit(None).cast("string").alias("_id"))
    # one renderer for every top-level value of the document, then a lookup
    # per column: the expression does not grow with the number of keys
    k, x = S.fresh("k"), S.fresh("x")
    rendered = F.expr(f"transform_values({sql_map('v')}, ({k}, {x}) -> {top_level_text_sql(x)})")
    staged = docs.select(rendered.alias("__r"))
    return staged.select(*[F.expr(f"try_element_at(__r, {S.lit(key)})").alias(key) for key in keys])


#: A numbered path: group, index without leading zeros, suffix.
NUMBERED_PATH = r"(?d)^(.+)_0*([0-9]+)_(.+)$"
PART = "struct<key struct<group string, digits int, index string>, suffix string, ord array<int>, value string>"


def split_leaves(flat: DataFrame, order_by: str = "line_id") -> DataFrame:
    """``order_by`` and ``parts``: the leaves with their path split into ``key`` (group and index) and ``suffix``.

    A path without a number has an empty group and is its own suffix. Keys sort by
    group and then by index as a number of any size.
    """
    x, pattern = S.fresh("x"), S.lit(NUMBERED_PATH)
    group, index, suffix = (f"regexp_extract({x}.path, {pattern}, {i})" for i in (1, 2, 3))
    key = f"named_struct('group', {group}, 'digits', length({index}), 'index', {index})"
    part = f"named_struct('key', {key}, 'suffix', coalesce(nullif({suffix}, ''), {x}.path), 'ord', {x}.ord, 'value', {x}.value)"
    return flat.select(F.col(order_by), F.expr(f"transform(leaves, {x} -> {part})").cast(f"array<{PART}>").alias("parts"))


def name_catalog(split: DataFrame, order_by: str = "line_id") -> tuple[list[str], dict[str, list[str]]]:
    """Parent columns, and the suffixes of each group, in order of appearance. Only names reach the driver, no positions."""
    leaf = split.select(F.col(order_by).alias("o"), F.inline("parts"))
    names = leaf.groupBy(F.col("key.group").alias("group"), "suffix").agg(
        F.min(F.struct("o", "ord")).alias("first"), F.min(F.struct("key.digits", "key.index", "o", "ord")).alias("place")
    )
    rows = names.collect()
    parents = [r["suffix"] for r in sorted(rows, key=lambda r: r["first"]) if not r["group"]]
    starts: dict[str, tuple] = {}
    for r in rows:
        starts[r["group"]] = min(r["first"], starts.get(r["group"], r["first"]))
    groups: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (starts[r["group"]], r["group"], r["place"])):
        if r["group"]:
            groups.setdefault(r["group"], []).append(r["suffix"])
    return parents, groups


def denormalize_documents(flat: DataFrame, order_by: str = "line_id", lineage: bool = False) -> DataFrame:
    """Nested route for dump documents: numbered leaves become rows inside their document.

    With ``lineage`` each row also names its document (``order_by``), its group
    (``element_group``) and the element in it (``element_index``, NULL for blanks).
    """
    stacked, parents, suffixes = stacked_documents(flat, order_by)
    own = [order_by, F.col("row.key.group").alias("element_group"), F.expr("CASE WHEN row.key.digits > 0 THEN CAST(row.key.index AS BIGINT) END").alias("element_index")]
    value = {n: F.col("row.value")[n] for n in suffixes}
    columns = [(F.coalesce(value[n], F.col("parent")[n]) if n in value else F.col("parent")[n]).alias(n) for n in parents]
    return stacked.select(*(own if lineage else []), *columns, *[value[n].alias(n) for n in suffixes if n not in parents])


def stacked_documents(flat: DataFrame, order_by: str = "line_id") -> tuple[DataFrame, list[str], list[str]]:
    """The rows of the nested route as ``parent`` and ``row.value``, maps from name to text, and the names in both.

    A document's leaves are sorted by group and index, and each run of one index is
    a row. An entry of blanks for every group of the collection sorts before them and
    stays only where the group has no other row. Names become columns, positions do
    not, so the plan does not grow with the length of arrays.
    """
    split = split_leaves(flat, order_by)
    parents, groups = name_catalog(split, order_by)
    x = S.fresh("x")
    own = f"map_from_entries(transform(filter(parts, {x} -> {x}.key.group = ''), {x} -> struct({x}.suffix, {x}.value)))"
    if not groups:
        key = "named_struct('group', CAST(NULL AS STRING), 'digits', 0, 'index', '')"
        return split.select(order_by, F.expr(own).alias("parent"), F.expr(f"named_struct('key', {key}, 'value', CAST(map() AS MAP<STRING, STRING>))").alias("row")), parents, []
    blanks = [{"key": {"group": g, "digits": 0, "index": ""}, "suffix": n, "ord": [], "value": ""} for g, names in groups.items() for n in names]
    holders = f"from_json({S.lit(json.dumps(blanks))}, 'array<{PART}>')"

    def rows(parts: str) -> str:
        i, j, k, y = (S.fresh(c) for c in "ijky")
        starts = f"filter(sequence(0, size({parts}) - 1), {i} -> {i} = 0 OR get({parts}, {i} - 1).key != get({parts}, {i}).key)"

        def cut(begins: str) -> str:
            end = f"coalesce(get({begins}, {k} + 1), size({parts})) - 1"
            # of leaves with one suffix the last stays
            last = f"filter(sequence({i}, {end}), {j} -> {j} = {end} OR get({parts}, {j} + 1).suffix != get({parts}, {j}).suffix)"
            values = f"map_from_entries(transform({last}, {j} -> struct(get({parts}, {j}).suffix, get({parts}, {j}).value)))"
            return f"transform({begins}, ({i}, {k}) -> named_struct('key', get({parts}, {i}).key, 'value', {values}))"

        kept = lambda found: f"filter({found}, ({y}, {k}) -> {y}.key.digits > 0 OR coalesce(get({found}, {k} + 1).key.group != {y}.key.group, true))"
        return S.let(S.let(starts, cut), kept)

    filled = f"filter(parts, {x} -> {x}.key.group != '' AND NOT {blank_sql(f'{x}.value')})"
    # both are built before the document is repeated over its rows
    whole = split.select(order_by, F.expr(own).alias("parent"), F.expr(S.let(f"sort_array(concat({holders}, {filled}))", rows)).alias("rows"))
    return whole.select(order_by, "parent", F.explode("rows").alias("row")), parents, list(dict.fromkeys(n for names in groups.values() for n in names))


def flattened(docs: DataFrame, order_by: str = "line_id") -> DataFrame:
    """Leaves of parsed documents, checkpointed in the shared folder.

    The leaves feed several jobs (checks, the path catalog, the export); the
    checkpoint cuts the lineage so the documents are flattened once.
    """
    from docplane.operators.documents import leaves

    shared_dir(docs.sparkSession)
    keep = [c for c in docs.columns if c not in ("v", "text")]
    return leaves(docs).select(*keep, "leaves", "mixed", "too_deep").checkpoint(eager=True)


def normalize_documents(docs: DataFrame, route: Route | None = None, order_by: str = "line_id") -> tuple[DataFrame, Route]:
    """The exported table of a dump collection, and the route taken.

    Raises :class:`CollectionError` when a document holds an object array
    mixed with other values, as the flattening rules cannot place it.
    """
    if route is None:
        route = route_documents(docs, order_by)
    if route.total_docs == 0:
        return docs.sparkSession.createDataFrame([], "_id string"), route
    docs = spread(docs, route.total_docs)
    if not route.has_nested:
        return simple_documents(docs, order_by), route
    flat = flattened(docs, order_by)
    bad = flat.agg(F.count_if(F.col("mixed")).alias("mixed"), F.count_if(F.col("too_deep")).alias("deep")).first()
    if bad["mixed"]:
        raise CollectionError(f"{bad['mixed']} documents hold an object array mixed with other values")
    if bad["deep"]:
        raise CollectionError(f"{bad['deep']} documents nest deeper than the flattening limit")
    return denormalize_documents(flat, order_by), route
