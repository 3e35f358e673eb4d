"""Sales in rejected stage files and elements that can be read without guessing.

The normal load takes a file only as one JSON array, and timestamps only in ISO
form.  Here objects are also read from a body that is one object, one object
per line, or an array that was cut off, and day-first timestamps are accepted.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.functions import json_values as jv
from minutely.operators.landing import STAGING_TYPED, parse_bodies

DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$"
TEXT_FIELDS = ("order_id", "product_name", "category", "region")
# What an array may hold between its last complete element and the place where it was cut.
UNFINISHED = re.compile(r"""(?x) (?: [\s{}\[\],:] | "(?:[^"\\]|\\.)*+" | -?[0-9][-+.0-9eE]* | true | false | null )*+
                            (?: "(?:[^"\\]|\\.)*+\\? | - | t(?:ru?)? | f(?:a(?:ls?)?)? | n(?:ul?)? )?""", re.DOTALL)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


JSON = json.JSONDecoder(parse_constant=_no_constant)


def _cut_off(rest: str) -> bool:
    """Whether `rest` may be the beginning of an element; a broken one that is complete may not."""
    if not UNFINISHED.fullmatch(rest):
        return False
    depth = 0
    for sign in re.findall(r'"(?:[^"\\]|\\.)*+(?:"|\\?$)|[\[{\]}]', rest, re.DOTALL):
        depth += (sign in "[{") - (sign in "]}")
        if depth <= 0 and sign in ("]", "}"):
            return False
    return True


def _elements_of_cut_array(body: str) -> list[str]:
    found, at = [], body.index("[") + 1
    while True:
        at += len(body[at:]) - len(body[at:].lstrip())
        try:
            _, end = JSON.raw_decode(body, at)
        except ValueError:
            return found if _cut_off(body[at:]) else []
        found.append(body[at:end])
        rest = body[end:].lstrip()
        if not rest:
            return found
        if rest[0] != ",":  # closed, but followed by something, or broken
            return []
        at = len(body) - len(rest) + 1


def loose_elements(body: str | None) -> list[str]:
    """The JSON texts of the elements of a body that is no complete array, in order; none if it is something else."""
    body = (body or "").strip()
    if body.startswith("["):
        return _elements_of_cut_array(body)
    for texts in ([body], [line for line in body.split("\n") if line.strip()]):
        try:
            if texts and all(isinstance(JSON.decode(text), dict) for text in texts):
                return texts
        except ValueError:
            continue
    return []


def candidates(files: DataFrame) -> DataFrame:
    """(file_id, file_name, file_pos, element) of all objects that the normal load rejects, whether readable or not.

    Only bodies that are no array pass through Python.
    """
    @F.pandas_udf("array<string>")
    def read_loose(bodies: pd.Series) -> pd.Series:
        return bodies.map(loose_elements)

    parsed = parse_bodies(files.withColumn("text", F.col("body")))
    whole = parsed.where("_elements IS NOT NULL").select("file_id", "file_name", F.posexplode("_elements").alias("file_pos", "element"))
    time = jv.as_text(jv.field(F.col("element"), "order_timestamp"))
    day_first = whole.where(jv.is_object(F.col("element"))).where(time.rlike(DAY_FIRST))
    loose = parsed.where("_elements IS NULL").select(
        "file_id", "file_name", F.posexplode(read_loose("text")).alias("file_pos", "json"))
    read = loose.select("file_id", "file_name", "file_pos", F.try_parse_json("json").alias("element"))
    return day_first.unionByName(read.where(jv.is_object(F.col("element"))))


def _local_time(raw: Column) -> tuple[Column, Column]:
    """(value, ok): a day-first or ISO local timestamp."""
    iso, iso_ok = jv.as_local_timestamp(raw)
    text = F.when(jv.json_type(raw) == "STRING", jv.as_text(raw))
    day_first = F.when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4:00").try_cast("timestamp_ntz"))
    return F.coalesce(iso, day_first), iso_ok | day_first.isNotNull()


def typed_strictly(found: DataFrame) -> DataFrame:
    """Candidates with the staging columns and `readable`, true if every value has its proper type."""
    fields = {c: F.col(f"f_{c}") for c in STAGING_TYPED if c not in ("file_name", "file_pos")}
    split = found.select("*", *[jv.field(F.col("element"), c).alias(f"f_{c}") for c in fields])

    def text(c: str, *types: str) -> tuple[Column, Column]:
        return jv.as_text(fields[c]), fields[c].isNull() | jv.json_type(fields[c]).isin("STRING", *types)
    typed = {c: text(c) for c in TEXT_FIELDS} | {
        "product_id": text("product_id", *jv.INTEGER_TYPES), "quantity": jv.as_json_integer(fields["quantity"]),
        "unit_price": jv.as_cents(fields["unit_price"]), "total_amount": jv.as_cents(fields["total_amount"]),
        "order_timestamp": _local_time(fields["order_timestamp"])}
    readable = F.forall(F.array(*[ok for _, ok in typed.values()]), lambda ok: F.coalesce(ok, F.lit(False)))
    return split.select("file_id", "file_name", "file_pos", *[typed[c][0].alias(c) for c in fields], readable.alias("readable"))
