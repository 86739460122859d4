"""Statistical payloads whose cells are addressed by position, flattened to rows.

Price cubes number their cells from 0 with the last dimension running fastest.
Statistical messages key each series by the places of its codes.  Both are
decoded inside their own row with array functions and exploded once at the end,
so the code lists of a body are not copied for every cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import to_number

# ``value`` stays text, since it is an object in one body and an array in the next.
_CUBE_BODY = ("struct<id:array<string>, size:array<bigint>, value:string, "
              "dimension:map<string,struct<category:struct<index:map<string,bigint>>>>>")
_CODES = "array<struct<id:string, `value`:string>>"
_MESSAGE_BODY = (
    "struct<data:struct<"
    "dataSets:array<struct<structure:int, series:map<string,struct<observations:map<string,string>>>>>, "
    f"structures:array<struct<dimensions:struct<series:array<struct<id:string, `values`:{_CODES}>>, "
    f"observation:array<struct<id:string, `values`:{_CODES}>>>>>>>")


def _cells(value: Column) -> Column:
    """(pos, value) of every cell, from an object keyed by number or from an array."""
    dense = F.transform(F.from_json(value, "array<double>"),
                        lambda v, i: F.struct(i.cast("long").alias("pos"), v.alias("value")))
    sparse = F.transform(F.map_entries(F.from_json(value, "map<string,double>")),
                         lambda e: F.struct(e["key"].try_cast("long").alias("pos"), e["value"].alias("value")))
    return F.when(value.startswith("["), dense).otherwise(sparse)


def _axis(cube: Column, dim: str) -> Column:
    """How far apart and how many the steps along a dimension are, and the codes by place."""
    at = F.array_position(cube["id"], F.lit(dim)).cast("int")
    faster = F.slice(cube["size"], at + 1, F.size(cube["size"]))
    index = F.map_entries(cube["dimension"][dim]["category"]["index"])
    return F.when(at > 0, F.struct(
        F.aggregate(faster, F.lit(1).cast("long"), lambda a, n: a * n).alias("stride"),
        F.get(cube["size"], at - 1).alias("length"),
        F.transform(index, lambda e: e["value"]).alias("places"),
        F.transform(index, lambda e: e["key"]).alias("codes")))


def flatten_cubes(pages: DataFrame, dims: Sequence[str],
                  keep: Sequence[str] = ("page_id", "fetched_at")) -> DataFrame:
    """One row per non-null cell of every cube body, with a code column per dimension.

    The order of dimensions and codes in a body doesn't matter.  A dimension
    that the cube lacks gives null codes.  Bodies that are null, not JSON or
    without values give no rows.
    """
    parsed = pages.select(*keep, F.from_json("body", _CUBE_BODY).alias("_cube"))
    ready = parsed.select(*keep, _cells(F.col("_cube.value")).alias("_cells"),
                          *[_axis(F.col("_cube"), d).alias(f"_axis_{d}") for d in dims])

    def code(pos: Column, axis: Column) -> Column:
        place = F.floor(pos / axis["stride"]) % axis["length"]
        return F.get(axis["codes"], F.array_position(axis["places"], place).cast("int") - 1)

    filled = F.filter("_cells", lambda x: x["pos"].isNotNull() & x["value"].isNotNull())
    rows = F.transform(filled, lambda x: F.struct(
        *[code(x["pos"], F.col(f"_axis_{d}")).alias(d) for d in dims], x["value"].alias("value")))
    return ready.select(*keep, F.inline(rows))


def flatten_messages(pages: DataFrame, dims: Sequence[str], keep: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """One row per observation of every statistical message: a code per dimension, period and value.

    A series key such as ``0:3:1:0`` holds the place of its code in each
    dimension's list, in the order in which the message lists them.  An observation
    is a number, a text, or an array that starts with one; those without a
    number drop.
    """
    data = pages.select(*keep, F.from_json("body", _MESSAGE_BODY)["data"].alias("_data"))
    sets = data.select(*keep, "_data", F.explode("_data.dataSets").alias("_set"))
    layout = F.get("_data.structures", F.coalesce("_set.structure", F.lit(0)))["dimensions"]
    series = sets.select(*keep, layout.alias("_layout"), F.explode("_set.series").alias("_key", "_series"))
    placed = series.withColumn("_at", F.transform(F.split("_key", ":"), lambda k: k.try_cast("int")))

    def code(dim: str) -> Column:
        axis = F.array_position(F.transform("_layout.series", lambda a: a["id"]), F.lit(dim)).cast("int") - 1
        found = F.get(F.get("_layout.series", axis)["values"], F.get("_at", axis))
        return F.coalesce(found["id"], found["value"])

    def observed(e: Column) -> Column:
        period = F.get(F.get("_layout.observation", F.lit(0))["values"], e["key"].try_cast("int"))
        text = F.when(e["value"].startswith("["), F.get_json_object(e["value"], "$[0]")).otherwise(e["value"])
        return F.struct(F.coalesce(period["value"], period["id"]).alias("period"), to_number(text).alias("value"))

    rows = placed.select(*keep, *[code(d).alias(d) for d in dims],
                         F.inline(F.transform(F.map_entries("_series.observations"), observed)))
    return rows.where("value is not null")
