"""The service's tool calls: declared argument shapes, validation and item extraction.

A logged call is ``(seq, ts, session_id, tool, arguments)`` where ``arguments``
is JSON text. Validation parses the text once into a VARIANT and checks the
declared shape with JVM expressions, so a number where a string is expected is
caught (a typed JSON reader would silently turn ``5`` into ``"5"``). The first
broken rule, in this order, is the call's error:

``unknown tool``, ``null arguments``, ``not json``, ``not an object``,
``missing field`` (a required field absent or null at any depth),
``wrong type`` (strings must be strings, lists arrays, list items objects).
Extra fields are allowed and empty lists are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STR = "string"

# Declared argument shapes: top-level field -> str, [str], or [ {field: shape} ].
ENTITY_ITEM = {"name": STR, "entityType": STR, "observations": [STR]}
RELATION_ITEM = {"from": STR, "to": STR, "relationType": STR}
ADD_ITEM = {"entityName": STR, "contents": [STR]}
DELETE_OBS_ITEM = {"entityName": STR, "observations": [STR]}

TOOL_SHAPES = {
    "create_entities": {"entities": [ENTITY_ITEM]},
    "create_relations": {"relations": [RELATION_ITEM]},
    "add_observations": {"observations": [ADD_ITEM]},
    "delete_entities": {"entityNames": [STR]},
    "delete_observations": {"deletions": [DELETE_OBS_ITEM]},
    "delete_relations": {"relations": [RELATION_ITEM]},
    "read_graph": {},
    "search_nodes": {"query": STR},
    "open_nodes": {"names": [STR]},
}
WRITE_TOOLS = ("create_entities", "create_relations", "add_observations",
               "delete_entities", "delete_observations", "delete_relations")
READ_TOOLS = ("read_graph", "search_nodes", "open_nodes")

# Typed schemas used to extract the items of a call that passed validation.
ITEM_DDL = {
    "entities": "array<struct<name:string,entityType:string,observations:array<string>>>",
    "relations": "array<struct<`from`:string,`to`:string,relationType:string>>",
    "observations": "array<struct<entityName:string,contents:array<string>>>",
    "deletions": "array<struct<entityName:string,observations:array<string>>>",
    "entityNames": "array<string>",
    "names": "array<string>",
    "query": "string",
}


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("ARRAY"), F.lit(False))


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def _absent(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(True))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _elements(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _item_missing(shape: dict):
    return lambda e: _is_object(e) & _missing(e, shape)


def _item_wrong(shape: dict):
    return lambda e: ~_is_object(e) | _wrong(e, shape)


def _missing(obj: Column, shape: dict) -> Column:
    """Some required field, at any depth, is absent or null."""
    out = F.lit(False)
    for name, sub in shape.items():
        val = _field(obj, name)
        out = out | _absent(val)
        if isinstance(sub, list) and isinstance(sub[0], dict):
            inner = sub[0]
            out = out | (_is_array(val) & _any(_elements(val), _item_missing(inner)))
    return out


def _wrong(obj: Column, shape: dict) -> Column:
    """Some present field has the wrong JSON type, at any depth."""
    out = F.lit(False)
    for name, sub in shape.items():
        val = _field(obj, name)
        present = ~_absent(val)
        if sub == STR:
            out = out | (present & ~_is_string(val))
        elif isinstance(sub[0], dict):
            inner = sub[0]
            out = out | (present & ~_is_array(val)) | (
                _is_array(val) & _any(_elements(val), _item_wrong(inner)))
        else:
            out = out | (present & ~_is_array(val)) | (_is_array(val) & _any(
                _elements(val), lambda e: ~_is_string(e)))
    return out


def call_error(tool: Column, arguments: Column) -> Column:
    """The first rule a call breaks, or null for a valid call."""
    v = F.try_parse_json(arguments)
    missing = F.lit(None).cast("boolean")
    wrong = F.lit(None).cast("boolean")
    m_case = None
    w_case = None
    for name, shape in TOOL_SHAPES.items():
        m = _missing(v, shape)
        w = _wrong(v, shape)
        m_case = F.when(tool == name, m) if m_case is None else m_case.when(tool == name, m)
        w_case = F.when(tool == name, w) if w_case is None else w_case.when(tool == name, w)
    missing = m_case.otherwise(F.lit(False))
    wrong = w_case.otherwise(F.lit(False))
    return (F.when(~tool.isin(*TOOL_SHAPES), F.lit("unknown tool"))
            .when(arguments.isNull(), F.lit("null arguments"))
            .when(v.isNull(), F.lit("not json"))
            .when(~_is_object(v), F.lit("not an object"))
            .when(missing, F.lit("missing field"))
            .when(wrong, F.lit("wrong type")))


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical rows."""
    return calls.dropDuplicates(["seq"])


def audit_calls(calls: DataFrame) -> DataFrame:
    """``(seq, error)`` for every distinct call that breaks a rule."""
    return (distinct_calls(calls)
            .select("seq", call_error(F.col("tool"), F.col("arguments")).alias("error"))
            .where(F.col("error").isNotNull()))


def with_validity(calls: DataFrame) -> DataFrame:
    """Distinct calls with ``error`` (null when valid) and the parsed ``args`` variant.

    Input that already carries ``error`` (see :func:`validated_log`) is not
    validated again.
    """
    if "error" not in calls.columns:
        calls = (distinct_calls(calls)
                 .withColumn("error", call_error(F.col("tool"), F.col("arguments"))))
    return calls.withColumn("args", F.try_parse_json("arguments"))


def validated_log(calls: DataFrame) -> DataFrame:
    """Distinct calls with their ``error``, validated once and checkpointed.

    Replay reads the log in several branches; checkpointing the validated log
    to the shared checkpoint folder keeps the costly shape checks to one pass
    and cuts the lineage, so a lost executor re-reads files rather than
    re-validating.
    """
    from factweave.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(calls.sparkSession)
    out = (distinct_calls(calls)
           .withColumn("error", call_error(F.col("tool"), F.col("arguments"))))
    return out.checkpoint(eager=True)


def items_of(calls: DataFrame, tool: str, field: str) -> DataFrame:
    """Exploded items of valid calls of ``tool``: ``seq, item, <item fields>``.

    ``calls`` must come from :func:`with_validity`; only valid calls are used.
    """
    typed = F.variant_get(F.col("args"), f"$['{field}']", ITEM_DDL[field])
    picked = (calls.where((F.col("tool") == tool) & F.col("error").isNull())
              .select("seq", "ts", F.posexplode(typed).alias("item", "it")))
    if ITEM_DDL[field].startswith("array<struct"):
        return picked.select("seq", "ts", "item", "it.*")
    return picked.select("seq", "ts", "item", F.col("it").alias("value"))
