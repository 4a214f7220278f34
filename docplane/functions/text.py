"""Render Spark values as the text the exporter writes, as Spark SQL expressions.

Every exported cell is a string. Scalars follow Python's ``str``: doubles in
shortest round-trip form (``23.0``, ``10000000.0``, ``1e-05``, ``1e+16``),
booleans as ``True``/``False``, timestamps as ISO text with a ``T`` and six
fraction digits (none when the fraction is zero). Arrays of scalars become
JSON text (``json.dumps`` style: ``", "`` separators, ``\\uXXXX`` escapes) and,
on the simple route, containers become Python literals (``repr`` style).

Each builder takes a Spark SQL expression (as text) and returns the SQL text
of its rendering; callers parse a whole projection once with ``F.expr``.
Everything runs in the JVM; nothing goes through Python workers. The JVM's
``Double.toString`` is not always the shortest round-trip form, so digits are
chosen here: the first of 15, 16 or 17 significant digits (any count for
subnormals) that reads back as the same double.

Lambda variables get unique names, so builders nest freely inside
``transform``/``filter`` bodies.
"""

from __future__ import annotations

import itertools

from pyspark.sql import types as T

_ids = itertools.count()


def fresh(prefix: str = "v") -> str:
    return f"__{prefix}{next(_ids)}"


def lit(s: str) -> str:
    """A SQL string literal (raw escaping: backslashes and quotes doubled via the escape form)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def let(value: str, body) -> str:
    """Evaluate ``value`` once, bind it to a fresh variable and evaluate ``body(var)``."""
    v = fresh("l")
    return f"transform(array({value}), {v} -> {body(v)})[0]"


# ---------------------------------------------------------------- doubles


def python_double(x: str) -> str:
    """``repr(float)`` of a double.

    Fast path: for normal doubles the JVM's own text is the shortest round-trip
    form whenever it has at most 15 significant digits (any two decimals of 15
    digits read back as different doubles), and in positional form it is
    already Python's text. Otherwise the digits are the first of 15/16/17
    significant digits (any count for subnormals) that reads back as the same
    double, and the exponent picks Python's notation: positional when
    ``-4 <= exponent < 16``.
    """
    if len(x) > 40:
        # a long input expression is evaluated once instead of at every use
        return let(f"CAST({x} AS DOUBLE)", python_double)
    d = f"CAST({x} AS DOUBLE)"
    j = f"CAST({d} AS STRING)"
    sig = f"length(regexp_replace(regexp_replace(regexp_replace({j}, 'E.*$', ''), '[^0-9]', ''), '^0+|0+$', ''))"
    fast = f"(NOT (abs({d}) > 0 AND abs({d}) < 2.2250738585072014E-308) AND {sig} <= 15)"
    # most values are settled by their size and the length of their text: here the JVM writes no exponent
    short = f"({d} = 0 OR abs({d}) >= 0.001D AND abs({d}) < 10000000D) AND length({j}) <= 16"
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {short} THEN {j} "
        f"WHEN isnan({d}) THEN 'nan' WHEN {d} = double('inf') THEN 'inf' WHEN {d} = double('-inf') THEN '-inf' "
        f"WHEN {fast} AND instr({j}, 'E') = 0 THEN {j} "
        f"WHEN {fast} THEN {_from_scientific(j)} "
        f"ELSE {let(d, _shortest)} END"
    )


def _shortest(v: str) -> str:
    normal = "array(" + ", ".join(f"format_string('%.{p}e', {v})" for p in (14, 15, 16)) + ")"
    sub = "array(" + ", ".join(f"format_string('%.{p}e', {v})" for p in range(17)) + ")"
    c = fresh("c")
    cands = f"CASE WHEN abs({v}) < 2.2250738585072014E-308 THEN {sub} ELSE {normal} END"
    sci = f"coalesce(try_element_at(filter({cands}, {c} -> CAST({c} AS DOUBLE) = {v}), 1), format_string('%.16e', {v}))"
    return let(sci, _from_scientific)


def _from_scientific(s: str) -> str:
    """Python text from ``d.ddd e/E exponent`` text (JVM or ``%e`` style)."""
    digits = f"regexp_replace(concat(regexp_extract({s}, '^-?([0-9])', 1), regexp_extract({s}, '^-?[0-9]\\\\.?([0-9]*)[eE]', 1)), '0+$', '')"
    exp = f"CAST(regexp_extract({s}, '[eE]([+-]?[0-9]+)$', 1) AS INT)"
    parts = (
        f"named_struct('neg', substring({s}, 1, 1) = '-', "
        f"'d', CASE WHEN {digits} = '' THEN '0' ELSE {digits} END, "
        f"'e', CASE WHEN {digits} = '' THEN 0 ELSE {exp} END)"
    )
    return let(parts, _from_parts)


def _from_parts(p: str) -> str:
    d, e = f"{p}.d", f"{p}.e"
    n = f"length({d})"
    pos_nonneg = (
        f"CASE WHEN {n} <= {e} + 1 THEN concat(rpad({d}, {e} + 1, '0'), '.0') "
        f"ELSE concat(substring({d}, 1, {e} + 1), '.', substring({d}, {e} + 2)) END"
    )
    pos_neg = f"concat('0.', repeat('0', -{e} - 1), {d})"
    mant = f"CASE WHEN {n} > 1 THEN concat(substring({d}, 1, 1), '.', substring({d}, 2)) ELSE {d} END"
    exp_txt = f"concat(CASE WHEN {e} < 0 THEN '-' ELSE '+' END, CASE WHEN abs({e}) < 10 THEN '0' ELSE '' END, CAST(abs({e}) AS STRING))"
    unsigned = (
        f"CASE WHEN {e} >= -4 AND {e} < 16 THEN (CASE WHEN {e} >= 0 THEN {pos_nonneg} ELSE {pos_neg} END) "
        f"ELSE concat({mant}, 'e', {exp_txt}) END"
    )
    return f"concat(CASE WHEN {p}.neg THEN '-' ELSE '' END, {unsigned})"


def json_double(x: str) -> str:
    return let(
        f"CAST({x} AS DOUBLE)",
        lambda v: f"CASE WHEN isnan({v}) THEN 'NaN' WHEN {v} = double('inf') THEN 'Infinity' "
        f"WHEN {v} = double('-inf') THEN '-Infinity' ELSE {python_double(v)} END",
    )


# ------------------------------------------------------------- timestamps


def python_timestamp(x: str) -> str:
    return f"regexp_replace(date_format({x}, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\"), '\\\\.000000$', '')"


def python_timestamp_spaced(x: str) -> str:
    return f"regexp_replace(date_format({x}, 'yyyy-MM-dd HH:mm:ss.SSSSSS'), '\\\\.000000$', '')"


def python_bool(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {x} THEN 'True' ELSE 'False' END"


# ---------------------------------------------------------------- strings

_NON_PRINTABLE = "[\\\\p{Cc}\\\\p{Cf}\\\\p{Cs}\\\\p{Co}\\\\p{Cn}\\\\p{Zl}\\\\p{Zp}\\\\p{Zs}]"


def json_string(x: str) -> str:
    """JSON string literal with ASCII-only escapes (``json.dumps``); UTF-16 units for the rest."""

    def body(s: str) -> str:
        u = fresh("u")
        simple = f"regexp_replace(regexp_replace({s}, '\\\\\\\\', '\\\\\\\\\\\\\\\\'), '\"', '\\\\\\\\\"')"
        per_unit = (
            f"CASE WHEN {u} = '0022' THEN '\\\\\"' WHEN {u} = '005C' THEN '\\\\\\\\' "
            f"WHEN {u} = '000A' THEN '\\\\n' WHEN {u} = '000D' THEN '\\\\r' WHEN {u} = '0009' THEN '\\\\t' "
            f"WHEN {u} = '0008' THEN '\\\\b' WHEN {u} = '000C' THEN '\\\\f' "
            f"WHEN {u} >= '0020' AND {u} <= '007E' THEN decode(unhex({u}), 'UTF-16BE') "
            f"ELSE concat('\\\\u', lower({u})) END"
        )
        escaped = f"array_join(transform(regexp_extract_all(hex(encode({s}, 'UTF-16BE')), '([0-9A-F]{{4}})', 1), {u} -> {per_unit}), '')"
        plain = f"{s} RLIKE '^[ !#-\\\\[\\\\]-~]*\\\\z'"
        return f"concat('\"', CASE WHEN {plain} THEN {s} WHEN {s} RLIKE '^[ -~]*\\\\z' THEN {simple} ELSE {escaped} END, '\"')"

    return let(x, body)


def python_string(x: str) -> str:
    """``repr`` of a string: quote choice, backslash escapes, printable non-ASCII kept."""

    def body(s: str) -> str:
        ch = fresh("ch")
        dq = f"(instr({s}, '''') > 0 AND instr({s}, '\"') = 0)"
        plain = f"regexp_replace({s}, '\\\\\\\\', '\\\\\\\\\\\\\\\\')"
        plain = f"CASE WHEN {dq} THEN {plain} ELSE regexp_replace({plain}, '''', '\\\\\\\\''') END"
        hex32 = f"lower(hex(encode({ch}, 'UTF-32')))"
        code = f"CAST(conv(hex(encode({ch}, 'UTF-32')), 16, 10) AS BIGINT)"
        one = (
            f"CASE WHEN {ch} = '\\\\' THEN '\\\\\\\\' WHEN {ch} = '''' AND NOT {dq} THEN '\\\\''' "
            f"WHEN {ch} = '\\t' THEN '\\\\t' WHEN {ch} = '\\n' THEN '\\\\n' WHEN {ch} = '\\r' THEN '\\\\r' "
            f"WHEN {ch} RLIKE '^[ -~]\\\\z' THEN {ch} "
            f"WHEN {ch} RLIKE '^{_NON_PRINTABLE}\\\\z' THEN (CASE WHEN {code} < 256 THEN concat('\\\\x', substring({hex32}, 7, 2)) "
            f"WHEN {code} < 65536 THEN concat('\\\\u', substring({hex32}, 5, 4)) ELSE concat('\\\\U', {hex32}) END) "
            f"ELSE {ch} END"
        )
        rich = f"array_join(transform(regexp_extract_all({s}, '(?s)(.)', 1), {ch} -> {one}), '')"
        needs = f"{s} RLIKE '[\\\\p{{Cc}}\\\\p{{Cf}}\\\\p{{Cs}}\\\\p{{Co}}\\\\p{{Cn}}\\\\p{{Zl}}\\\\p{{Zp}}\\\\p{{Zs}}&&[^ ]]'"
        q = f"CASE WHEN {dq} THEN '\"' ELSE '''' END"
        return f"concat({q}, CASE WHEN {needs} THEN {rich} ELSE {plain} END, {q})"

    return let(x, body)


def is_blank(x: str) -> str:
    return f"({x} IS NULL OR {x} RLIKE '(?U)^\\\\s*\\\\z')"


# ------------------------------------------------------- typed dispatching

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def scalar_text(x: str, dt: T.DataType) -> str:
    """Exporter text of a typed scalar; NULL stays NULL."""
    if isinstance(dt, T.StringType):
        return x
    if isinstance(dt, _INTEGRAL) or isinstance(dt, T.DecimalType):
        return f"CAST({x} AS STRING)"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return python_double(x)
    if isinstance(dt, T.BooleanType):
        return python_bool(x)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return python_timestamp(x)
    if isinstance(dt, T.DateType):
        return f"date_format({x}, 'yyyy-MM-dd')"
    if isinstance(dt, T.BinaryType):
        return f"concat('b''', hex({x}), '''')"
    if isinstance(dt, T.NullType):
        return "CAST(NULL AS STRING)"
    return f"CAST({x} AS STRING)"


def json_text(x: str, dt: T.DataType) -> str:
    """``json.dumps(value, default=str)`` text; NULL gives ``null``."""
    if isinstance(dt, T.StringType):
        inner = json_string(x)
    elif isinstance(dt, _INTEGRAL):
        inner = f"CAST({x} AS STRING)"
    elif isinstance(dt, T.DecimalType):
        inner = json_string(f"CAST({x} AS STRING)")
    elif isinstance(dt, (T.DoubleType, T.FloatType)):
        inner = json_double(x)
    elif isinstance(dt, T.BooleanType):
        inner = f"CASE WHEN {x} THEN 'true' ELSE 'false' END"
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        inner = json_string(python_timestamp_spaced(x))
    elif isinstance(dt, T.DateType):
        inner = json_string(f"date_format({x}, 'yyyy-MM-dd')")
    elif isinstance(dt, T.ArrayType):
        e = fresh("e")
        inner = f"concat('[', array_join(transform({x}, {e} -> {json_text(e, dt.elementType)}), ', '), ']')"
    elif isinstance(dt, T.StructType):
        parts = [f"concat({lit(json_dumps_key(f.name))}, ': ', {json_text(f'{x}.{quote(f.name)}', f.dataType)})" for f in dt.fields]
        inner = f"concat('{{', concat_ws(', ', {', '.join(parts)}), '}}')" if parts else "'{}'"
    elif isinstance(dt, T.MapType):
        kv = fresh("kv")
        entry = f"concat({json_string(scalar_text(f'{kv}.key', dt.keyType))}, ': ', {json_text(f'{kv}.value', dt.valueType)})"
        inner = f"concat('{{', array_join(transform(map_entries({x}), {kv} -> {entry}), ', '), '}}')"
    else:
        inner = json_string(f"CAST({x} AS STRING)")
    return f"CASE WHEN {x} IS NULL THEN 'null' ELSE {inner} END"


def json_dumps_key(name: str) -> str:
    """A field name as ``json.dumps`` writes it (computed here, it is a constant)."""
    import json

    return json.dumps(name)


def python_literal(x: str, dt: T.DataType) -> str:
    """``repr`` text of a value; NULL inside containers is ``None``."""
    if isinstance(dt, T.StringType):
        inner = python_string(x)
    elif isinstance(dt, _INTEGRAL):
        inner = f"CAST({x} AS STRING)"
    elif isinstance(dt, T.DecimalType):
        inner = f"concat('Decimal(''', CAST({x} AS STRING), ''')')"
    elif isinstance(dt, (T.DoubleType, T.FloatType)):
        inner = python_double(x)
    elif isinstance(dt, T.BooleanType):
        inner = python_bool(x)
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        inner = python_string(scalar_text(x, dt))
    elif isinstance(dt, T.ArrayType):
        e = fresh("e")
        inner = f"concat('[', array_join(transform({x}, {e} -> {python_literal(e, dt.elementType)}), ', '), ']')"
    elif isinstance(dt, T.StructType):
        parts = [f"concat({lit(repr(f.name))}, ': ', {python_literal(f'{x}.{quote(f.name)}', f.dataType)})" for f in dt.fields]
        inner = f"concat('{{', concat_ws(', ', {', '.join(parts)}), '}}')" if parts else "'{}'"
    elif isinstance(dt, T.MapType):
        kv = fresh("kv")
        entry = f"concat({python_literal(f'{kv}.key', dt.keyType)}, ': ', {python_literal(f'{kv}.value', dt.valueType)})"
        inner = f"concat('{{', array_join(transform(map_entries({x}), {kv} -> {entry}), ', '), '}}')"
    else:
        inner = python_string(f"CAST({x} AS STRING)")
    return f"CASE WHEN {x} IS NULL THEN 'None' ELSE {inner} END"


def text_or_null(x: str, dt: T.DataType, json: bool) -> str:
    txt = json_text(x, dt) if json else python_literal(x, dt)
    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) ELSE {txt} END"
