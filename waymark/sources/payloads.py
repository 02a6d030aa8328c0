"""Decoding of stored JSON payloads into typed rows.

A weather payload has the blocks `daily`, `hourly` and `current`; a place search has the block `results`. Each
block is validated independently, so an error in one does not invalidate the others. A valid block is parsed once,
by `from_json` against a declared schema. Only rejected blocks are parsed again, to determine the rejection reason.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.times import parse_iso_times
from waymark.operators.columns import with_columns_no_pushdown
from waymark.runtime import repartition_by_weight

ARRIVAL_ORDER_COLUMNS = ("ingested_at", "payload_id", "position")
"""Columns that sort flattened rows by arrival; deduplication keeps the last row per key."""

MAX_ABS_MEASURE = 2_000_000_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_END_SENTINEL = "waymark_end_of_payload"


def parse_json_object(text: Column | str, fields: str = "") -> Column:
    """Parse `text` into a struct of `fields`; null unless it is one complete JSON object matching those types.

    `from_json` ignores anything after the first value, so the text is wrapped in an envelope and is considered
    complete if exactly one object precedes the envelope's end sentinel. The sentinel is a hash of the text, so
    the text cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"body":['),
        text,
        F.lit(f',{{"{_END_SENTINEL}":"'),
        sentinel,
        F.lit('"}]}'),
    )
    fields_ddl = ", ".join(filter(None, [fields, f"{_END_SENTINEL}: string"]))
    parsed = F.from_json(
        envelope,
        f"body array<struct<{fields_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        body = wrapper["body"]
        is_complete = (
            wrapper["error"].isNull()
            & (F.size(body) == 2)
            & (F.get(body, 1)[_END_SENTINEL] == sentinel)
        )
        return F.when(is_complete, F.get(body, 0))

    return F.get(F.transform(F.array(parsed), unwrap), 0)


def extract_key_paths(text: Column | str) -> Column:
    """Return a JSON object's distinct keys, with second-level keys as 'outer.inner'; null unless it is a complete object."""

    def extract_paths(value_type: str, get_keys: Callable[[Column], Column]) -> Column:
        def get_entry_paths(entry: Column) -> Column:
            nested_keys = F.coalesce(get_keys(entry["value"]), F.array())
            return F.array_append(
                F.transform(
                    nested_keys, lambda key: F.concat_ws(".", entry["key"], key)
                ),
                entry["key"],
            )

        entries = F.map_entries(
            F.from_json(text, f"map<string, {value_type}>", _STRICT_JSON_OPTIONS)
        )
        return F.array_distinct(F.flatten(F.transform(entries, get_entry_paths)))

    # Variants distinguish an object from a string that looks like one, but reject objects with duplicate keys.
    variant_paths = extract_paths(
        "variant", lambda value: F.map_keys(value.try_cast("map<string, variant>"))
    )
    return F.when(
        parse_json_object(text).isNotNull(),
        F.coalesce(variant_paths, extract_paths("string", F.json_object_keys)),
    )


# Scalars are read as variants, which distinguish a missing key (SQL null) from a JSON null, and 5 from "5".
def _is_number_or_null_sql(value: str, limit: float = sys.float_info.max) -> str:
    is_number = f"schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN')"
    return f"(is_variant_null({value}) OR {is_number} AND abs(try_cast({value} AS double)) <= {limit}D)"


def _is_string_or_null_sql(value: str) -> str:
    return f"schema_of_variant({value}) IN ('STRING', 'VOID')"


# Rejection reasons are derived from the raw text, because variant parsing fails on any payload with duplicate keys.
def _json_field_sql(text: str, key: str, kind: str) -> str:
    """Build SQL that extracts one field of the JSON object in `text`; null if it is missing or not of type `kind`."""
    return f"from_json({text}, '`{key}` {kind}').`{key}`"


def _has_missing_keys_sql(
    text: str, keys: Iterable[str], parent: str | None = None
) -> str:
    """Build a SQL predicate that is true if `text`, or its field `parent`, is an object missing any of `keys`."""
    present = (
        f"map_keys({_json_field_sql(text, parent, 'map<string, string>')})"
        if parent
        else f"json_object_keys({text})"
    )
    return (
        f"array_size(array_except(array({', '.join(map(repr, keys))}), {present})) > 0"
    )


def _parse_measure_or_null(value: Column) -> Column:
    number = value.try_cast("double")
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
        & (F.abs(number) <= MAX_ABS_MEASURE),
        number,
    )


def _parse_timestamp_or_null(value: Column) -> Column:
    return F.get(parse_iso_times(F.array(value.try_cast("string")), "timestamp_ntz"), 0)


@dataclass(frozen=True)
class PayloadBlock(ABC):
    """Defines how one top-level key of a feed's payloads is decoded into rows.

    The expressions read the `block` column, parsed as `json_type`, and the `raw_data` text. `payloads_per_task`
    limits the data decoded per task to roughly 100 MB. A block that makes up most of its payload scales with the
    payload size, so it also sets `text_per_task`, in bytes.
    """

    name: str
    feed: str
    payloads_per_task: int = field(default=50_000, kw_only=True)
    text_per_task: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def json_type(self) -> str:
        """Return the Spark type used to parse the block."""

    @abstractmethod
    def elements(self) -> Column:
        """Return the block's rows as an array of structs."""

    @abstractmethod
    def is_sound(self) -> str:
        """Return a SQL predicate that is true if the block and its derived `elements` are valid."""

    @abstractmethod
    def lacks_key(self) -> str:
        """Return a SQL predicate that is true if the block is missing a required key."""

    def has_short_array(self) -> str:
        """Return a SQL predicate that is true if a required array is shorter than the `time` array."""
        return "false"


@dataclass(frozen=True)
class SeriesBlock(PayloadBlock):
    """Parallel arrays with one row per element of `time`. Invalid values in optional arrays become null."""

    time_type: str
    measures: Mapping[str, str]
    optional: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def json_type(self) -> str:
        required = [f"{key}: array<double>" for key in self.measures]
        optional = [f"{key}: variant" for key in self.optional]
        return f"struct<time: array<string>, {', '.join(required + optional)}>"

    def elements(self) -> Column:
        arrays = [parse_iso_times(F.col("block.time"), self.time_type).alias("date")]
        arrays += [
            F.expr(f"block.{key} AS {column}") for key, column in self.measures.items()
        ]
        arrays += [
            F.transform(
                F.expr(f"coalesce(try_cast(block.{key} AS array<variant>), array())"),
                parse,
            ).alias(key)
            for key, parse in self.optional.items()
        ]
        return F.slice(F.arrays_zip(*arrays), 1, F.array_size("block.time"))

    def is_sound(self) -> str:
        conditions = ["NOT exists(elements.date, time -> time IS NULL)"]
        for key in self.measures:
            max_abs = f"greatest(array_max(block.{key}), -array_min(block.{key}), 0)"
            conditions.append(
                f"array_size(block.{key}) >= array_size(block.time) AND {max_abs} <= {MAX_ABS_MEASURE}"
            )
        return " AND ".join(conditions)

    def lacks_key(self) -> str:
        return _has_missing_keys_sql("raw_data", ["time", *self.measures], self.name)

    def has_short_array(self) -> str:
        series_type = f"struct<{', '.join(f'{key}: array<string>' for key in ['time', *self.measures])}>"
        any_shorter = " OR ".join(
            f"array_size(series.{key}) < array_size(series.time)"
            for key in self.measures
        )
        return f"exists(array({_json_field_sql('raw_data', self.name, series_type)}), series -> {any_shorter})"


@dataclass(frozen=True)
class ObservationBlock(PayloadBlock):
    """A single timestamp with one value per measure."""

    measures: Mapping[str, str]

    def json_type(self) -> str:
        return f"struct<{', '.join(f'{key}: variant' for key in ['time', *self.measures])}>"

    def elements(self) -> Column:
        values = [
            F.expr(f"try_cast(block.{key} AS double) AS {column}")
            for key, column in self.measures.items()
        ]
        return F.array(
            F.struct(
                _parse_timestamp_or_null(F.col("block.time")).alias("date"), *values
            )
        )

    def is_sound(self) -> str:
        numeric_checks = [
            _is_number_or_null_sql(f"block.{key}", MAX_ABS_MEASURE)
            for key in self.measures
        ]
        return " AND ".join(["elements[0].date IS NOT NULL", *numeric_checks])

    def lacks_key(self) -> str:
        return _has_missing_keys_sql("raw_data", ["time", *self.measures], self.name)


@dataclass(frozen=True)
class PlacesBlock(PayloadBlock):
    """An array of places. One invalid place invalidates the whole block."""

    def json_type(self) -> str:
        return """array<struct<
            poi: struct<name: variant, categories: array<variant>>,
            address: struct<freeformAddress: variant>,
            position: struct<lat: variant, lon: variant>,
            dist: double,
            score: double>>"""

    def elements(self) -> Column:
        return F.expr("""transform(block, place -> named_struct(
                'score', place.score,
                'distance', place.dist,
                'latitude', try_cast(place.position.lat AS double),
                'longitude', try_cast(place.position.lon AS double),
                'address', try_cast(place.address.freeformAddress AS string),
                'category', try_cast(get(place.poi.categories, 0) AS string),
                'landmark_name', try_cast(place.poi.name AS string)))""")

    def is_sound(self) -> str:
        return f"""forall(block, place ->
            {_is_string_or_null_sql("place.poi.name")}
            AND {_is_number_or_null_sql("place.position.lat")}
            AND {_is_number_or_null_sql("place.position.lon")}
            AND place.address IS NOT NULL
            AND coalesce({_is_string_or_null_sql("place.address.freeformAddress")}, true)
            AND coalesce(forall(place.poi.categories, item -> schema_of_variant(item) = 'STRING'), true)
            AND greatest(abs(place.dist), abs(place.score), 0) < double('Infinity'))"""

    def lacks_key(self) -> str:
        return f"""exists({_json_field_sql("raw_data", self.name, "array<string>")}, place ->
            {_has_missing_keys_sql("place", ["poi", "address", "position"])}
            OR {_has_missing_keys_sql("place", ["name"], "poi")}
            OR {_has_missing_keys_sql("place", ["lat", "lon"], "position")})"""


# Mappings from the APIs' JSON keys to output column names.
DAILY = SeriesBlock(
    "daily",
    "weather",
    "date",
    {
        "temperature_2m_max": "temp_max",
        "temperature_2m_min": "temp_min",
        "wind_speed_10m_max": "wind_speed_max",
        "weather_code": "weather_code",
    },
)
DAILY_EXTENDED = replace(
    DAILY,
    optional={
        "rain_sum": _parse_measure_or_null,
        "showers_sum": _parse_measure_or_null,
        "snowfall_sum": _parse_measure_or_null,
        "daylight_duration": _parse_measure_or_null,
        "sunset": _parse_timestamp_or_null,
    },
)
HOURLY = SeriesBlock(
    "hourly",
    "weather",
    "timestamp_ntz",
    {
        "temperature_2m": "temp",
        "relative_humidity_2m": "humidity",
        "rain": "rain",
        "showers": "showers",
        "snowfall": "snowfall",
        "visibility": "visibility",
        "wind_speed_10m": "wind_speed",
        "weather_code": "weather_code",
    },
    payloads_per_task=4_000,
    text_per_task=32 * 2**20,
)
CURRENT = ObservationBlock(
    "current",
    "weather",
    {
        "temperature_2m": "temperature",
        "is_day": "is_day",
        "rain": "rain",
        "snowfall": "snowfall",
        "showers": "showers",
        "weather_code": "weather_code",
        "wind_speed_10m": "wind_speed",
        "relative_humidity_2m": "humidity",
        "precipitation": "precipitation",
    },
)
RESULTS = PlacesBlock("results", "landmarks", text_per_task=32 * 2**20)
BLOCKS_BY_FEED = {"weather": (DAILY, HOURLY, CURRENT), "landmarks": (RESULTS,)}


def _add_block_columns(
    payloads: DataFrame, blocks: Sequence[PayloadBlock]
) -> DataFrame:
    """Add a column named after each block, containing its rows or null if the block is invalid."""

    def parse_blocks(*selected_blocks: PayloadBlock) -> Column:
        return parse_json_object(
            "raw_data",
            ", ".join(
                f"`{block.name}`: {block.json_type()}" for block in selected_blocks
            ),
        )

    df = payloads.withColumn("parsed", parse_blocks(*blocks))
    for block in blocks:
        value = F.col("parsed")[block.name]
        if len(blocks) > 1:
            # A type mismatch in one block fails the combined parse, so fall back to parsing each block separately.
            value = F.when(
                F.isnull("parsed"), parse_blocks(block)[block.name]
            ).otherwise(value)
        is_valid = (
            f"city IS NOT NULL AND ingested_at IS NOT NULL AND {block.is_sound()}"
        )
        df = (
            df.withColumn("block", value)
            .withColumn("elements", block.elements())
            .withColumn(block.name, F.expr(f"IF({is_valid}, elements, NULL)"))
        )
    return with_columns_no_pushdown(
        df, **{block.name: F.col(block.name) for block in blocks}
    )


def _reason(block: PayloadBlock) -> Column:
    return (
        F.when(F.isnotnull(block.name), None)
        .when(F.expr("city IS NULL OR ingested_at IS NULL"), "no_origin")
        .when(parse_json_object("raw_data").isNull(), "not_json")
        .when(
            F.expr(
                f"{_has_missing_keys_sql('raw_data', [block.name])} OR {block.lacks_key()}"
            ),
            "missing_key",
        )
        .when(F.expr(block.has_short_array()), "short_array")
        .otherwise("bad_value")
    )


def in_portions(payloads: DataFrame, blocks: Sequence[PayloadBlock]) -> DataFrame:
    """Repartition bronze payloads to limit the decoded size of the given blocks per task."""
    weight = F.lit(1 / min(block.payloads_per_task for block in blocks))
    if byte_limits := [block.text_per_task for block in blocks if block.text_per_task]:
        weight = F.greatest(weight, F.octet_length("raw_data") / min(byte_limits))
    return repartition_by_weight(payloads, "id", weight)


def decode_blocks(payloads: DataFrame, blocks: Sequence[PayloadBlock]) -> DataFrame:
    """Decode and validate several blocks of each bronze payload with a single read and parse.

    Each block's rows are in a column named after it, and `raw_data` is kept only if a block is invalid. Use
    `select_block` to extract one block from the result.
    """
    any_invalid = " OR ".join(f"{block.name} IS NULL" for block in blocks)
    return (
        _add_block_columns(payloads, blocks)
        .withColumn("raw_data", F.expr(f"IF({any_invalid}, raw_data, NULL)"))
        .select(
            F.expr("id AS payload_id"),
            "city",
            "ingested_at",
            "raw_data",
            *[block.name for block in blocks],
            *[_reason(block).alias(f"{block.name}_reason") for block in blocks],
        )
    )


def select_block(decoded_df: DataFrame, block: PayloadBlock) -> DataFrame:
    """Select one block from the output of `decode_blocks`, in the schema that `decode` returns."""
    return decoded_df.selectExpr(
        "payload_id",
        "city",
        "ingested_at",
        f"{block.name} AS elements",
        f"{block.name}_reason AS reason",
        "raw_data",
    )


def decode(payloads: DataFrame, block: PayloadBlock) -> DataFrame:
    """Decode and validate one block of each bronze payload.

    Returns one row per payload: `payload_id`, `city` and `ingested_at`, plus either the block's rows in
    `elements`, or a `reason` and the `raw_data`. The reason is the first match among `no_origin` (no city or
    ingest time), `not_json`, `missing_key`, `short_array` and `bad_value`.
    """
    return select_block(decode_blocks(payloads, [block]), block)


def filter_valid(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded payloads whose block is valid."""
    return decoded_df.filter("elements IS NOT NULL").drop("reason", "raw_data")


def filter_non_empty(decoded_df: DataFrame) -> DataFrame:
    """Return the valid payloads that contain at least one row."""
    return filter_valid(decoded_df).filter("size(elements) > 0")


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded payloads whose block is invalid, with the rejection reason and the raw text."""
    return decoded_df.filter("elements IS NULL").drop("elements")


def flatten(decoded_df: DataFrame) -> DataFrame:
    """Explode each valid block into one row per element, with its `position` and the payload's columns."""
    passthrough_columns = [
        name
        for name in decoded_df.columns
        if name not in ("elements", "reason", "raw_data")
    ]
    exploded_df = decoded_df.selectExpr(
        *passthrough_columns, "posexplode(elements) AS (position, element)"
    )
    return exploded_df.selectExpr(*passthrough_columns, "position", "element.*")
