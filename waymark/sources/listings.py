"""Read and parse hotel and restaurant listings from CSV exports.

Each file has its own header, which may reorder or omit columns, and a malformed file must be rejected entirely.
Spark's CSV reader applies one column order to all files and cannot report an unclosed quote, so files are read as
text and split into records and fields with column expressions. A file on disk is never loaded into memory whole:
its lines are read in parallel and grouped into splits of a few thousand lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.numbers import parse_integer, parse_number
from waymark.runtime import stored

# Field values that are parsed as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]+|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_CLOSED_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CLOSED_RECORD_PATTERN = rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

LINES_PER_CHUNK = 2048
_RECORDS_PER_SHUFFLED_ROW = 128

_PARSERS = {"bigint": parse_integer, "double": parse_number}


@dataclass(frozen=True)
class ExportSpec:
    """A CSV export definition: its feed name, target table schema, and header-to-column mapping."""

    feed: str
    schema: schemas.Schema
    columns: Mapping[str, str]


RESTAURANTS = ExportSpec(
    "restaurants",
    schemas.RESTAURANTS,
    {
        "Restaurant ID": "resturantid",
        "Restaurant Name": "restaurant_name",
        "Category": "category",
        "City": "city",
        "Area": "area",
        "Longitude": "longitude",
        "Latitude": "latitude",
    },
)
HOTELS = ExportSpec(
    "hotels",
    schemas.HOTELS,
    {
        "Type": "type",
        "Name": "name",
        "Link": "link",
        "Latitude": "latitude",
        "Longitude": "longitude",
        "Check-In Time": "check_in_time",
        "Check-Out Time": "check_out_time",
        "Overall Rating": "overall_rating",
        "Reviews": "reviews",
        "Location Rating": "location_rating",
        "Amenities": "amenities",
        "Excluded Amenities": "excluded_amenities",
        "Essential Info": "essential_info",
        "Nearby Places": "nearby_places",
        "Ratings Breakdown": "ratings_breakdown",
        "Reviews Breakdown": "reviews_breakdown",
        "Rate per Night (Lowest)": "rate_per_night_lowest",
        "Rate per Night (Before Taxes and Fees)": "rate_per_night_before_taxes_and_fees",
        "Total Rate (Lowest)": "total_rate_lowest",
        "Total Rate (Before Taxes and Fees)": "total_rate_before_taxes_and_fees",
    },
)


def _split_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _has_unclosed_quote(records: Column | str) -> Column:
    return F.coalesce(
        ~F.try_element_at(records, F.lit(-1)).rlike(_CLOSED_RECORD_PATTERN),
        F.lit(False),
    )


def _read_line_chunks(
    spark: SparkSession, path: str, lines_per_chunk: int
) -> DataFrame:
    """Read the files into one row per `chunk`, whose `text` concatenates about `lines_per_chunk` lines.

    Chunk sizes are jittered so that multiline records cannot span every chunk boundary.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS n",
        "value",
    )
    chunk_id_sql = f"(n + pmod(hash(n DIV {lines_per_chunk}), {lines_per_chunk})) DIV {lines_per_chunk}"
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(n, value))).value, '\n') || '\n' AS text"
    )
    return stored(
        lines_df.groupBy(
            "file_name", F.expr(f"struct(file_block_start, {chunk_id_sql}) AS chunk")
        ).agg(text)
    )


def _plan_splits(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's split (`piece`) and `records_before` offset, and its file's `header` and `unclosed` flag.

    A chunk may start inside or outside a quoted field, so it is parsed both ways. If both parses end in the same
    quote state, that is the chunk's end state; otherwise the chunk preserves or flips the previous state. A chunk
    that starts inside quotes is merged into the previous split.
    """
    parsed_df = chunks_df.withColumns(
        {
            "a": _split_records(F.col("text")),
            "b": _split_records(F.concat(F.lit('"'), "text")),
        }
    )
    opens_quote = _has_unclosed_quote("a").alias("opens")
    stays_open = _has_unclosed_quote("b").alias("stays_open")
    record_stats = [
        F.expr("size(a) AS if_outside"),
        F.expr("size(b) - 1 AS if_inside"),
        F.expr("get(a, 0) AS first"),
    ]
    chunk_window = Window.partitionBy("file_name").orderBy("chunk")
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_parity = F.last(
        F.expr("IF(opens = stays_open, int(opens) + flips, NULL)"), True
    ).over(chunk_window)
    return (
        parsed_df.select("file_name", "chunk", opens_quote, stays_open, *record_stats)
        .withColumn(
            "flips", F.count_if(F.expr("opens AND NOT stays_open")).over(chunk_window)
        )
        .withColumn(
            "ends_inside", (F.zeroifnull(base_parity) + F.col("flips")) % 2 == 1
        )
        .withColumn("inside", F.lag("ends_inside", 1, False).over(chunk_window))
        .withColumn("unclosed", F.last("ends_inside").over(file_window))
        .withColumn("records", F.expr("IF(inside, if_inside, if_outside)"))
        .select(
            "file_name",
            "chunk",
            F.count_if(F.expr("unclosed OR NOT inside"))
            .over(chunk_window)
            .alias("piece"),
            (F.sum("records").over(chunk_window) - F.col("records")).alias(
                "records_before"
            ),
            F.first("first", True).over(file_window).alias("header"),
            "unclosed",
        )
    )


def read_export_files(
    spark: SparkSession,
    path: str,
    export: ExportSpec,
    piece_lines: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read UTF-8 files of any size from a path or glob into rows of `file_name`, `feed` and `content`.

    Each row is one split: the file's header followed by complete records. `records_before` counts the file's data
    records in earlier splits, and `unclosed` is true if the file ends inside a quoted field.
    """
    chunks_df = _read_line_chunks(spark, path, piece_lines)
    planned_df = chunks_df.join(_plan_splits(chunks_df), ["file_name", "chunk"])
    grouped_by_split = planned_df.groupBy("file_name", "piece", "header", "unclosed")
    text = F.expr(
        "array_join(sort_array(collect_list(struct(chunk, text))).text, '') AS text"
    )
    return grouped_by_split.agg(
        text, F.min("records_before").alias("before")
    ).selectExpr(
        "file_name",
        f"'{export.feed}' AS feed",
        r"IF(before > 0, header || '\r\n' || text, text) AS content",
        "int(greatest(before - 1, 0)) AS records_before",
        "unclosed",
    )


def _unquote_field(text: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(text, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        text.startswith('"'),
        F.concat(unescaped, F.regexp_extract(text, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(text)


def _parse_fields(record: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        _unquote_field,
    )


def _nullify_null_tokens(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def _split_into_records(files_df: DataFrame, export: ExportSpec) -> DataFrame:
    """Return one row per record or rejected split, with the field index of each export column in `places`."""
    if "records_before" not in files_df.columns:
        files_df = files_df.withColumns(
            {"records_before": F.lit(0), "unclosed": F.lit(False)}
        )
    content = F.col("content")
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    lines_df = files_df.withColumn("lines", _split_records(text))
    known_headers_sql = f"array({', '.join(map(repr, export.columns))})"
    file_error = (
        F.when(F.col("unclosed") | _has_unclosed_quote("lines"), "unclosed_quote")
        .when(
            F.expr(f"size(array_except(header, {known_headers_sql})) > 0"),
            "unknown_header",
        )
        .when(F.expr("size(array_distinct(header)) < size(header)"), "repeated_header")
    )
    validated_df = lines_df.withColumn(
        "header", _parse_fields(F.get("lines", 0))
    ).withColumns(
        {
            "places": F.expr(
                f"transform({known_headers_sql}, name -> int(array_position(header, name)) - 1)"
            ),
            "file_fault": file_error,
        }
    )
    # The downstream sort samples its input. Shuffling here keeps that from reading and splitting the files twice.
    batch_size = _RECORDS_PER_SHUFFLED_ROW
    batches_sql = f"transform(sequence(0, size(lines), {batch_size}), skipped -> slice(lines, skipped + 2, {batch_size}))"
    batches_sql = f"posexplode(IF(file_fault IS NULL, {batches_sql}, array(array(content)))) AS (batch, texts)"
    return (
        validated_df.selectExpr(
            "file_name", "places", "file_fault", "records_before", batches_sql
        )
        .repartition("file_name", "records_before", "batch")
        .selectExpr("*", "posexplode(texts) AS (place, text)")
        .selectExpr(
            "file_name",
            "places",
            "file_fault",
            f"records_before + batch * {batch_size} + place AS index",
            "text",
        )
    )


def parse_exports(files_df: DataFrame, export: ExportSpec) -> DataFrame:
    """Parse the export's files into records, ordered by file name and position within the file.

    Each row has `file_name`, a 1-based `record_number`, the export's typed columns, and, if rejected, a `reason`
    and its `raw_text`. A rejected file yields one row per split, with a null record number. Records are shuffled
    before their fields are parsed, so a very large file does not cause a straggler task. Cache or checkpoint the
    result before filtering it, or each filter will parse the fields again.
    """
    records_df = _split_into_records(
        files_df.filter(F.col("feed") == export.feed), export
    )
    sorted_df = records_df.repartitionByRange(
        "file_name", "index"
    ).sortWithinPartitions("file_name", "index")
    raw_values = F.transform(
        F.expr("transform(places, place -> get(fields, place))"), _nullify_null_tokens
    )
    fields = _parse_fields(F.expr("IF(file_fault IS NULL, text, NULL)"))
    fields_df = sorted_df.withColumn("fields", fields).withColumn("texts", raw_values)

    typed_columns = {}
    error_exprs = [
        "file_fault",
        "IF(size(fields) > array_max(places) + 1, 'surplus_fields', NULL)",
    ]
    for index, column in enumerate(export.columns.values()):
        typed_columns[column] = F.expr(f"get(texts, {index})")
        if parse := _PARSERS.get(export.schema[column]):
            typed_columns[column] = parse(typed_columns[column])
            error_exprs.append(
                f"IF({column} IS NULL AND get(texts, {index}) IS NOT NULL, 'bad_{column}', NULL)"
            )
    return (
        fields_df.withColumns(typed_columns)
        .withColumn("reason", F.expr(f"coalesce({', '.join(error_exprs)})"))
        .selectExpr(
            "file_name",
            "IF(file_fault IS NULL, index + 1, NULL) AS record_number",
            *typed_columns,
            "reason",
            "IF(reason IS NULL, NULL, text) AS raw_text",
        )
    )
