"""Raw documents: JSON dump lines parsed to Variant, rendered and flattened.

Dump lines carry one document each in extended JSON. A line is a document
when, trimmed of white space, it parses as a JSON object; every other line is
quarantined. ``{"$oid": h}``, ``{"$date": t}`` and ``{"$numberDecimal": d}``
wrappers count as scalars.

Flattening happens inside each row: a document's leaves are produced as an
``array<struct<path, value, ord>>`` by unrolling one level per step with
higher-order functions, so no shuffle and no per-row Python is involved. The
``ord`` field orders leaves for "the later key wins" and for first-appearance
column order: it holds the key's position in the document text at the top
level and the position within the parsed object below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docplane.functions import text as S
from docplane.sources.storage import spread

WRAPPERS = ("$oid", "$date", "$numberDecimal")
TRIM_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, TRIM_PATTERN, "")


def parse_lines(raw: DataFrame, text_col: str = "doc") -> DataFrame:
    """Add ``text`` (trimmed line), ``v`` (parsed Variant or NULL) and ``is_doc``.

    Of a repeated key the last one counts, which Spark leaves to a session setting.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = trimmed(F.col(text_col))
    v = F.try_parse_json(text)
    # JSON that begins with a brace is an object
    is_doc = F.coalesce(F.startswith("text", F.lit("{")) & F.col("v").isNotNull(), F.lit(False))
    return raw.withColumn("text", text).withColumn("v", v).withColumn("is_doc", is_doc)


def documents(raw: DataFrame, text_col: str = "doc") -> DataFrame:
    """The lines that are JSON objects, with ``text`` and ``v``."""
    return parse_lines(spread(raw), text_col).filter(F.col("is_doc")).drop("is_doc")


def quarantine(raw: DataFrame, text_col: str = "doc", reason: str = "not a JSON object") -> DataFrame:
    """The lines that are not JSON objects, kept (never dropped silently) with a reason."""
    return parse_lines(raw, text_col).filter(~F.col("is_doc")).drop("is_doc", "v").withColumn("reason", F.lit(reason))


# ------------------------------------------------------------ node kinds
# Rendering is written as SQL text (see docplane.functions.text) and parsed
# once per projection; the Column helpers below wrap it.


def as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def sql_map(v: str) -> str:
    return f"try_variant_get({v}, '$', 'map<string,variant>')"


def sql_array(v: str) -> str:
    return f"try_variant_get({v}, '$', 'array<variant>')"


def sql_wrapper_key(m: str) -> str:
    """Wrapper key of an object given as a map: ``$oid``, ``$date``, ``$numberDecimal`` or NULL."""
    k = f"try_element_at(map_keys({m}), 1)"
    return f"CASE WHEN size({m}) = 1 AND {k} IN ('$oid', '$date', '$numberDecimal') THEN {k} END"


def sql_is_object(v: str) -> str:
    return S.let(sql_map(v), lambda m: f"({m} IS NOT NULL AND {sql_wrapper_key(m)} IS NULL)")


def wrapper_key(v: Column) -> Column:
    m = as_map(v)
    k = F.try_element_at(F.map_keys(m), F.lit(1))
    return F.when((F.size(m) == 1) & k.isin(*WRAPPERS), k)


def is_object(v: Column) -> Column:
    """A JSON object that is not a scalar wrapper."""
    return as_map(v).isNotNull() & wrapper_key(v).isNull()


def _date_sql(d: str) -> str:
    """Text of the value inside a ``$date`` wrapper: ISO string, epoch millis or ``$numberLong``."""
    millis = f"coalesce(try_variant_get({d}, '$', 'long'), CAST(try_variant_get({d}, '$.$numberLong', 'string') AS BIGINT))"
    instant = (
        f"CASE WHEN try_variant_get({d}, '$', 'long') IS NULL AND try_variant_get({d}, '$', 'string') IS NOT NULL "
        f"THEN try_to_timestamp(try_variant_get({d}, '$', 'string')) ELSE timestamp_millis({millis}) END"
    )
    # independent of the session time zone: the UTC wall clock as TIMESTAMP_NTZ
    ntz = f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return S.python_timestamp(ntz)


def _wrapper_sql(m: str, key: str) -> str:
    """Text of a wrapper given as a map and its key."""
    inner = f"try_element_at({m}, {key})"
    return f"CASE WHEN {key} = '$date' THEN {_date_sql(inner)} ELSE try_variant_get({inner}, '$', 'string') END"


def _node_sql(v: str, body) -> str:
    """Bind ``struct(v, m, a, kind)`` and its wrapper key for a Variant expression; render with ``body``."""
    return S.let(f"named_struct('v', {v}, 'm', {sql_map(v)}, 'a', {sql_array(v)})", lambda n: _opened_sql(n, body))


def _opened_sql(n: str, body) -> str:
    """Like :func:`_node_sql` for a node whose object and array forms, ``m`` and ``a``, are known."""
    kind = f"CASE WHEN {n}.m IS NOT NULL THEN 'OBJECT' WHEN {n}.a IS NOT NULL THEN 'ARRAY' ELSE schema_of_variant({n}.v) END"
    packed = f"named_struct('v', {n}.v, 'm', {n}.m, 'a', {n}.a, 'kind', {kind})"
    return S.let(f"named_struct('p', {packed}, 'wk', {sql_wrapper_key(f'{n}.m')})", body)


_INTS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"


def _long_integer(v: str, kind: str) -> str:
    """An integer of more than 64 bits, which a Variant keeps as a decimal; smaller ones such as ``1.0`` had a fraction."""
    return f"({kind} LIKE 'DECIMAL(%,0)' AND try_variant_get({v}, '$', 'bigint') IS NULL)"


def _scalar_sql(q: str, mode: str) -> str:
    """Render a bound scalar node; ``mode`` is ``text``, ``json`` or ``python``."""
    p, wk = f"{q}.p", f"{q}.wk"
    v, kind = f"{p}.v", f"{p}.kind"
    num = f"(startswith({kind}, 'DECIMAL') OR {kind} IN ('DOUBLE', 'FLOAT'))"
    as_str = f"variant_get({v}, '$', 'string')"
    as_double = f"variant_get({v}, '$', 'double')"
    as_bool = f"variant_get({v}, '$', 'boolean')"
    wrapped = _wrapper_sql(f"{p}.m", wk)
    whole = f"({kind} IN {_INTS} OR {_long_integer(v, kind)})"
    if mode == "text":
        return (
            f"CASE WHEN {wk} IS NOT NULL THEN {wrapped} WHEN {kind} = 'VOID' THEN 'None' "
            f"WHEN {kind} = 'BOOLEAN' THEN (CASE WHEN {as_bool} THEN 'True' ELSE 'False' END) "
            f"WHEN {whole} THEN {as_str} WHEN {num} THEN {S.python_double(as_double)} ELSE {as_str} END"
        )
    if mode == "json":
        # str(datetime) inside JSON text has a space where ISO text has a T
        spaced = f"replace({wrapped}, 'T', ' ')"
        return (
            f"CASE WHEN {wk} = '$date' THEN {S.json_string(spaced)} WHEN {wk} IS NOT NULL THEN {S.json_string(wrapped)} "
            f"WHEN {kind} = 'VOID' THEN 'null' WHEN {kind} = 'BOOLEAN' THEN (CASE WHEN {as_bool} THEN 'true' ELSE 'false' END) "
            f"WHEN {whole} THEN {as_str} WHEN {num} THEN {S.json_double(as_double)} ELSE {S.json_string(as_str)} END"
        )
    return (
        f"CASE WHEN {wk} IS NOT NULL THEN {S.python_string(wrapped)} WHEN {kind} = 'VOID' THEN 'None' "
        f"WHEN {kind} = 'BOOLEAN' THEN (CASE WHEN {as_bool} THEN 'True' ELSE 'False' END) "
        f"WHEN {whole} THEN {as_str} WHEN {num} THEN {S.python_double(as_double)} ELSE {S.python_string(as_str)} END"
    )


def scalar_text_sql(v: str) -> str:
    """Exporter text of a scalar Variant (wrappers included).

    JSON null is ``'None'``; booleans ``True``/``False``; integers their
    digits; any other number Python's float text (Variant keeps ``23.0`` as a
    decimal, so decimals print as doubles); strings unchanged.
    """
    return _node_sql(v, lambda q: _scalar_sql(q, "text"))


def _token_sql(j: str, mode: str) -> str:
    """Re-render compact JSON text token by token (values nested two levels or more)."""
    t = S.fresh("t")
    true_t, false_t, null_t = ("true", "false", "null") if mode == "json" else ("True", "False", "None")
    decoded = f"get_json_object(concat('{{\"s\":', {t}, '}}'), '$.s')"
    string = S.json_string(decoded) if mode == "json" else S.python_string(decoded)
    one = (
        f"CASE WHEN {t} = ',' THEN ', ' WHEN {t} = ':' THEN ': ' WHEN startswith({t}, '\"') THEN {string} "
        f"WHEN {t} = 'true' THEN '{true_t}' WHEN {t} = 'false' THEN '{false_t}' WHEN {t} = 'null' THEN '{null_t}' "
        f"WHEN {t} RLIKE '[.eE]' THEN {S.python_double(f'try_cast({t} AS DOUBLE)')} ELSE {t} END"
    )
    pattern = S.lit(r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,:\[\]{}]++|[,:\[\]{}])')
    return f"array_join(transform(regexp_extract_all({j}, {pattern}, 1), {t} -> {one}), '')"


def container_sql(v: str, mode: str) -> str:
    """JSON (``mode='json'``) or Python-literal (``'python'``) text of any Variant value.

    Elements of the outer container and of containers in it are rendered with their
    own types; values nested deeper are re-rendered from ``to_json`` token by token
    (whole-valued decimals then print as integers). Keys come in sorted order.
    """
    return _node_sql(v, lambda q: _bound_container_sql(q, mode))


def _elements_sql(q: str, mode: str, levels: int = 2) -> str:
    """Comma-joined elements of a bound array or object node (without brackets).

    Containers in it are rendered with their own types for ``levels`` - 1 levels more,
    and token by token below.
    """
    key_fn = S.json_string if mode == "json" else S.python_string
    p = f"{q}.p"
    x, kv, e = S.fresh("x"), S.fresh("kv"), S.fresh("e")
    # arrays and objects share one element renderer: (key text or NULL, value)
    entries = (
        f"CASE WHEN {p}.kind = 'ARRAY' THEN transform({p}.a, {x} -> named_struct('k', CAST(NULL AS STRING), 'v', {x})) "
        f"ELSE transform(map_entries({p}.m), {kv} -> named_struct('k', {kv}.key, 'v', {kv}.value)) END"
    )
    inner = _node_sql(
        f"{e}.v",
        lambda r: _bound_container_sql(r, mode, levels - 1)
        if levels > 1
        else f"CASE WHEN {r}.p.kind IN ('ARRAY', 'OBJECT') AND {r}.wk IS NULL THEN {_token_sql(f'to_json({r}.p.v)', mode)} ELSE {_scalar_sql(r, mode)} END",
    )
    item = f"concat(CASE WHEN {e}.k IS NULL THEN '' ELSE concat({key_fn(f'{e}.k')}, ': ') END, {inner})"
    return f"array_join(transform({entries}, {e} -> {item}), ', ')"


def _bound_container_sql(q: str, mode: str, levels: int = 2) -> str:
    """Render a bound node: arrays and objects element by element, scalars directly."""
    body = _elements_sql(q, mode, levels)
    return (
        f"CASE WHEN {q}.p.kind = 'ARRAY' THEN concat('[', {body}, ']') "
        f"WHEN {q}.p.kind = 'OBJECT' AND {q}.wk IS NULL THEN concat('{{', {body}, '}}') "
        f"ELSE {_scalar_sql(q, mode)} END"
    )


def leaf_text_sql(n: str) -> str:
    """Text of a flattened leaf, given as its node: an array as JSON text, anything else as scalar text."""
    return _opened_sql(
        n, lambda q: f"CASE WHEN {q}.p.kind = 'ARRAY' THEN concat('[', {_elements_sql(q, 'json')}, ']') ELSE {_scalar_sql(q, 'text')} END"
    )


def json_text_sql(v: str) -> str:
    """JSON text of a Variant as ``json.dumps`` writes it (``", "``, ``": "``, ASCII escapes)."""
    return container_sql(v, "json")


def python_text_sql(v: str) -> str:
    """Python-literal text of a Variant (``repr`` of the decoded value)."""
    return container_sql(v, "python")


def top_level_text_sql(v: str) -> str:
    """Simple-route text of a top-level value: scalars as text, containers as Python literals."""
    return _node_sql(
        v,
        lambda q: f"CASE WHEN {q}.p.kind IN ('ARRAY', 'OBJECT') AND {q}.wk IS NULL THEN {_bound_container_sql(q, 'python')} "
        f"ELSE {_scalar_sql(q, 'text')} END",
    )


# ---------------------------------------------------------------- nesting


def is_nested(v: Column) -> Column:
    """Some top-level value is a non-empty object, or an array holding an object anywhere."""
    entries = F.map_values(as_map(v))

    def test(x: Column) -> Column:
        m = as_map(x)
        obj = m.isNotNull() & wrapper_key(x).isNull() & (F.size(m) > 0)
        arr = F.coalesce(F.exists(as_array(x), lambda e: is_object(e)), F.lit(False))
        return obj | arr

    return F.coalesce(F.exists(entries, test), F.lit(False))


def has_container(v: Column) -> Column:
    """Some top-level value is an object or an array, even an empty one (wrappers excepted)."""
    return F.coalesce(
        F.exists(F.map_values(as_map(v)), lambda x: (as_array(x).isNotNull()) | is_object(x)),
        F.lit(False),
    )


# ---------------------------------------------------------------- flatten

def _node(path: str, v: str, ord_: str, from_array: str) -> str:
    """A flatten node; its object/array forms are computed once, here."""
    return (
        f"named_struct('path', {path}, 'v', {v}, 'ord', {ord_}, "
        f"'m', {sql_map(v)}, 'a', {sql_array(v)}, 'fa', {from_array})"
    )


def _node_is_object(n: str) -> str:
    return f"({n}.m IS NOT NULL AND NOT (size({n}.m) = 1 AND try_element_at(map_keys({n}.m), 1) IN ('$oid', '$date', '$numberDecimal')))"


def _node_expands(n: str) -> str:
    """An object to open, or an array whose first element is an object."""
    return f"({_node_is_object(n)} OR coalesce({sql_is_object(f'try_element_at({n}.a, 1)')}, false))"


def _general(key: str) -> str:
    return f"CASE WHEN {key} RLIKE '^[0-9]+\\\\z' THEN '[]' ELSE {key} END"


def _node_children(n: str, sep: str, general: bool) -> str:
    kv, i, x, j = S.fresh("kv"), S.fresh("i"), S.fresh("x"), S.fresh("j")
    key, position = (_general(f"{kv}.key"), "'[]'") if general else (f"{kv}.key", f"CAST({j} AS STRING)")
    from_obj = (
        f"transform(map_entries({n}.m), ({kv}, {i}) -> "
        f"{_node(f'concat({n}.path, {S.lit(sep)}, {key})', f'{kv}.value', f'concat({n}.ord, array({i}))', 'false')})"
    )
    from_arr = (
        f"transform({n}.a, ({x}, {j}) -> "
        f"{_node(f'concat({n}.path, {S.lit(sep)}, {position})', x, f'concat({n}.ord, array({j}))', 'true')})"
    )
    return f"CASE WHEN {_node_is_object(n)} THEN {from_obj} ELSE {from_arr} END"


def nesting_depth(docs: DataFrame) -> int:
    """Deepest container nesting of any single document, counted from the brackets outside its strings."""
    brackets = "regexp_replace(regexp_replace(regexp_replace(text, '(?s)\\\\\\\\.', ''), '\"[^\"]*+\"', ''), '[^{}\\\\[\\\\]]++', '')"
    step = "CASE WHEN b IN ('{', '[') THEN s.now + 1 WHEN b IN ('}', ']') THEN s.now - 1 ELSE s.now END"
    depth = f"aggregate(split({brackets}, ''), named_struct('now', 0, 'most', 0), (s, b) -> named_struct('now', {step}, 'most', greatest(s.most, {step})), s -> s.most)"
    return docs.agg(F.max(F.expr(depth))).first()[0] or 0


def opened(docs: DataFrame, max_depth: int | None = None, sep: str = "_", general: bool = False) -> DataFrame:
    """Add ``nodes``, what is left of parsed documents when all objects and object arrays are open, ``mixed`` and ``too_deep``.

    Each step opens one level. With ``general`` array positions and keys of digits
    are written ``[]`` in paths. Without ``max_depth`` the number of steps comes from
    the deepest nesting in the data (one aggregate).
    """
    if max_depth is None:
        max_depth = max(nesting_depth(docs), 1)
    kv = S.fresh("kv")
    key = _general(f"{kv}.key") if general else f"{kv}.key"
    top = (
        f"transform(map_entries({sql_map('v')}), {kv} -> "
        f"{_node(key, f'{kv}.value', f'array(CAST(array_position(__keys, {kv}.key) AS INT))', 'false')})"
    )
    out = docs.withColumn("__keys", F.json_object_keys(F.col("text"))).withColumn("__n0", F.expr(top)).withColumn("__bad", F.lit(False))
    for d in range(max_depth):
        cur, nxt, n = f"__n{d}", f"__n{d + 1}", S.fresh("n")
        step = f"flatten(transform({cur}, {n} -> CASE WHEN {_node_expands(n)} THEN {_node_children(n, sep, general)} ELSE array({n}) END))"
        m = S.fresh("n")
        out = out.withColumn(nxt, F.expr(step)).withColumn(
            "__bad", F.expr(f"__bad OR exists({nxt}, {m} -> {m}.fa AND NOT {_node_is_object(m)})")
        ).drop(cur)
    last, n = f"__n{max_depth}", S.fresh("n")
    out = out.withColumn("mixed", F.col("__bad")).withColumn("too_deep", F.expr(f"exists({last}, {n} -> {_node_expands(n)})"))
    return out.withColumnRenamed(last, "nodes").drop("__bad", "__keys")


def leaves(docs: DataFrame, max_depth: int | None = None, sep: str = "_") -> DataFrame:
    """Add ``leaves`` (path/value/ord per leaf), ``mixed`` and ``too_deep`` to parsed documents.

    Scalars, wrappers and arrays that don't begin with an object are leaves. A document
    with a mixed object array is flagged ``mixed``; one still holding containers after
    ``max_depth`` steps is flagged ``too_deep``. Both give no leaves.
    """
    r = S.fresh("r")
    rendered = (
        f"transform(nodes, {r} -> named_struct('path', {r}.path, 'ord', {r}.ord, "
        f"'value', {leaf_text_sql(r)}))"
    )
    none = F.col("mixed") | F.col("too_deep")
    return opened(docs, max_depth, sep).withColumn("leaves", F.when(none, F.lit(None)).otherwise(F.expr(_last_wins_sql(rendered)))).drop("nodes")


def leaf_types(docs: DataFrame) -> DataFrame:
    """Add ``leaves``, the distinct (path, type) of parsed documents.

    Array positions and keys of digits are written ``[]``. Types are string, integer,
    double (a number with a fraction or exponent), boolean, null, array, objectid, date
    and decimal. What isn't an object in an array that begins with one is a leaf too.
    """
    r = S.fresh("r")
    wrapper = f"CASE {sql_wrapper_key(f'{r}.m')} WHEN '$oid' THEN 'objectid' WHEN '$date' THEN 'date' WHEN '$numberDecimal' THEN 'decimal' END"

    def named(kind: str) -> str:
        return f"CASE WHEN {kind} = 'VOID' THEN 'null' WHEN {kind} IN ('BOOLEAN', 'STRING') THEN lower({kind}) WHEN {kind} IN {_INTS} OR {_long_integer(f'{r}.v', kind)} THEN 'integer' ELSE 'double' END"

    scalar = S.let(f"schema_of_variant({r}.v)", named)
    one = f"named_struct('path', {r}.path, 'type', coalesce({wrapper}, CASE WHEN {r}.a IS NOT NULL THEN 'array' ELSE {scalar} END))"
    return opened(docs, general=True).withColumn("leaves", F.expr(f"array_distinct(transform(nodes, {r} -> {one}))")).drop("nodes")


def _last_wins_sql(arr: str) -> str:
    """Keep, per path, the leaf that comes last in document order.

    Sorting ``struct(path, ord, value)`` groups equal paths with the latest
    one last, so each leaf only needs to look at its right neighbour.
    """
    x, i = S.fresh("x"), S.fresh("i")
    return S.let(
        f"sort_array({arr})",
        lambda srt: f"filter({srt}, ({x}, {i}) -> coalesce(try_element_at({srt}, {i} + 2).path != {x}.path, true))",
    )


def doc_id_text(v: Column) -> Column:
    """Rendered top-level ``_id``: ``$oid`` hex, integer digits, a string itself; NULL when absent or null."""
    idv = "try_variant_get(v, '$._id', 'variant')"
    text = f"CASE WHEN {idv} IS NULL OR is_variant_null({idv}) THEN CAST(NULL AS STRING) ELSE {scalar_text_sql(idv)} END"
    return F.when(v.isNull(), F.lit(None)).otherwise(F.expr(text))
