"""Read and write review and catalogue dumps (gzipped JSON Lines), with strict schema validation on read.

Each line is parsed once, in the JVM, to Spark's variant type. Unlike the standard JSON reader, this
preserves each value's original type, so a quoted number is rejected rather than coerced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.lookup import LookupTable, join_lookup
from ratingflow.session import (
    run_concurrently,
    materialize,
    materialize_with_aggregates,
    make_scratch_path,
)
from ratingflow.sources.tables import create_small_table, repartition_small_scan
from ratingflow.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

MALFORMED = "malformed"

# Each field type maps its accepted variant types to a SQL template that casts the value {0}.
_ARRAY_TYPES = ("ARRAY<STRING>", "ARRAY<VOID>")
ID = {"STRING": "string({0})"}
INTEGER = {"BIGINT": "bigint({0})"}
NUMBER = dict.fromkeys(("DECIMAL", "BIGINT", "DOUBLE"), "double({0})")
URLS = dict.fromkeys(_ARRAY_TYPES, "cast({0} AS array<string>)")
TEXT = ID | dict.fromkeys(_ARRAY_TYPES, "array_join(cast({0} AS array<string>), ' ')")
TEXT_PARTS = URLS | {"STRING": "array(string({0}))"}


@dataclass(frozen=True)
class Field:
    json_key: str
    column: str
    readers: dict[str, str]


@dataclass(frozen=True)
class DumpFormat:
    """The schema of a dump. Every field is optional and nullable; undeclared keys are ignored."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def with_field(self, field: Field) -> DumpFormat:
        return replace(self, fields=(field, *self.fields))


REVIEWS = DumpFormat(
    "reviews",
    (
        Field("asin", "item_id", ID),
        Field("reviewerID", "user_id", ID),
        Field("overall", "rating", NUMBER),
        Field("reviewText", "review_text", TEXT),
        Field("summary", "summary", TEXT),
        Field("unixReviewTime", "review_time", INTEGER),
    ),
)
PRODUCTS = DumpFormat(
    "products",
    (
        Field("asin", "item_id", ID),
        Field("title", "title", TEXT),
        Field("brand", "brand", TEXT),
        Field("description", "description", TEXT_PARTS),
        Field("imageURLHighRes", "image_urls_hi", URLS),
        Field("imageURL", "image_urls", URLS),
    ),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped text files as (line_id, file_name, received_at, raw_line).

    ``line_id`` is the zero-based line number across all files in path order, and ``received_at`` is the
    file's modification time. Assigning IDs collects only one line count per input split to the driver.
    """
    lines_df = _with_line_ids(materialize(_scan_lines(spark, path)))
    return lines_df.select("line_id", "file_name", "received_at", "raw_line")


def read_dump(
    spark: SparkSession,
    path: str,
    dump_format: DumpFormat,
    id_col: str,
    id_json_key: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read dump files as typed rows, identified by the column ``id_col``.

    The ID is the line number, unless ``id_json_key`` names a JSON field that holds a unique integer.
    Lines are parsed on read and materialized once. Invalid lines are written to the ``quarantine`` path,
    which defaults to a location in the shared directory.
    """
    if id_json_key is not None:
        dump_format = dump_format.with_field(Field(id_json_key, id_col, INTEGER))
    parsed_df = parse_lines(_scan_lines(spark, path), dump_format)
    if id_json_key is not None:
        parsed_df = parsed_df.withColumn(
            "reason", F.expr(f"coalesce(reason, if({id_col} IS NULL, 'no key', NULL))")
        )
    compact_df = parsed_df.withColumn(
        "raw_line", F.expr("if(reason IS NULL, NULL, raw_line)")
    )
    parsed_df, counts = materialize_with_aggregates(
        compact_df, columnar=True, n_bad="count(reason)"
    )
    if id_json_key is None:
        parsed_df = _with_line_ids(parsed_df).withColumn(id_col, F.col("line_id"))
    elif counts["n_bad"]:
        parsed_df = _with_line_ids(parsed_df)
    if counts["n_bad"]:
        quarantine = quarantine or make_scratch_path(spark, "quarantine")
        VersionedTable(spark, quarantine).write(select_invalid_lines(parsed_df))
        logger.warning(
            "%d bad lines of %s are set aside in %s", counts["n_bad"], path, quarantine
        )
    return select_valid_rows(parsed_df).select(
        id_col, *(column for column in dump_format.columns if column != id_col)
    )


def write_dump(df: DataFrame, dump_format: DumpFormat, path: str) -> None:
    """Write ``df`` to a new directory as gzipped JSON Lines, renaming columns to their JSON keys."""
    renamed_df = df.select(
        *(F.col(field.column).alias(field.json_key) for field in dump_format.fields)
    )
    renamed_df.write.json(path, compression="gzip")


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines. Rows with the same ``line_id`` are assumed to be exact duplicates."""
    return lines_df.distinct()


def with_json_object(lines_df: DataFrame) -> DataFrame:
    """Add ``object``, a map of JSON keys to variant values, or null if the line is not exactly one JSON object."""
    # Keep the last value for duplicate keys. Spark only exposes this as a session setting.
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores anything after the first JSON value. Wrapping the line in an array, followed by
    # its checksum, forces the parser to consume the entire line.
    parse_expr = "try_cast(try_parse_json('[' || raw_line || ',' || xxhash64(raw_line) || ']') AS array<variant>)"
    is_single_value = (
        "size(_values) = 2 AND try_cast(get(_values, 1) AS bigint) = xxhash64(raw_line)"
    )
    object_expr = f"if({is_single_value}, try_cast(get(_values, 0) AS map<string, variant>), NULL)"
    return _with_column_evaluated_once(
        lines_df.withColumn("_values", F.expr(parse_expr)), "object", object_expr
    ).drop("_values")


def parse_lines(lines_df: DataFrame, dump_format: DumpFormat) -> DataFrame:
    """Add the dump's typed columns and a rejection ``reason``: null, 'malformed' or 'mistyped <first invalid key>'."""
    type_columns = {}
    value_columns = {}
    error_cases = [f"WHEN object IS NULL THEN '{MALFORMED}'"]
    for field in dump_format.fields:
        escaped_key = field.json_key.replace("\\", "\\\\").replace("'", "\\'")
        value_expr, type_col = f"object['{escaped_key}']", f"_type_{field.column}"
        type_columns[type_col] = F.expr(
            f"substring_index(schema_of_variant({value_expr}), '(', 1)"
        )
        error_cases.append(
            f"WHEN {type_col} NOT IN {(*field.readers, 'VOID')} THEN 'mistyped {escaped_key}'"
        )
        cast_cases = " ".join(
            f"WHEN '{type_name}' THEN {template.format(value_expr)}"
            for type_name, template in field.readers.items()
        )
        value_columns[field.column] = F.expr(f"CASE {type_col} {cast_cases} END")
    validated_df = _with_column_evaluated_once(
        with_json_object(lines_df).withColumns(type_columns),
        "reason",
        f"CASE {' '.join(error_cases)} END",
    )
    return validated_df.withColumns(value_columns).drop("object", *type_columns)


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "raw_line")


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "received_at", "reason", "raw_line"
    )


def parse_valid_rows(lines_df: DataFrame, dump_format: DumpFormat) -> DataFrame:
    """Deduplicate and parse the lines, returning the valid ones as typed rows."""
    return select_valid_rows(parse_lines(deduplicate_lines(lines_df), dump_format))


def load_lenient(
    lines_df: DataFrame, dump_format: DumpFormat, output_dir: str
) -> DataFrame:
    """Write valid rows to ``<output_dir>/rows`` and invalid lines to ``<output_dir>/quarantine``."""
    spark = lines_df.sparkSession
    parsed_df = materialize(parse_lines(deduplicate_lines(lines_df), dump_format))
    valid_df, _ = run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{output_dir}/rows").write(
            select_valid_rows(parsed_df)
        ),
        lambda: VersionedTable(spark, f"{output_dir}/quarantine").write(
            select_invalid_lines(parsed_df)
        ),
    )
    return valid_df


def load_strict(
    lines_df: DataFrame, dump_format: DumpFormat, output_dir: str
) -> DataFrame:
    """Write rows from files with no invalid lines to ``<output_dir>/rows`` and return per-file validation results."""
    parsed_df = materialize(
        parse_lines(deduplicate_lines(lines_df), dump_format).drop("raw_line")
    )
    file_stats_df = parsed_df.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr(f"count_if(reason = '{MALFORMED}') AS n_malformed"),
        F.expr(f"count_if(reason != '{MALFORMED}') AS n_mistyped"),
        F.expr("min(line_id) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
    )
    file_results = LookupTable.of(
        file_stats_df.withColumn("accepted", F.isnull("first_bad_line")), "file_name"
    )
    accepted_df = file_results.with_rows(file_results.rows.filter("accepted")).join(
        parsed_df, "left_semi"
    )
    VersionedTable(lines_df.sparkSession, f"{output_dir}/rows").write(
        accepted_df.select(select_valid_rows(parsed_df).columns)
    )
    return file_results.rows


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Count objects by top-level key and JSON type, along with the number of objects missing each key."""
    objects_df = with_json_object(deduplicate_lines(lines_df)).filter(
        "object IS NOT NULL"
    )
    # Append a null sentinel entry to each object, so the null field's count is the total object count.
    entries_df = objects_df.selectExpr(
        "inline(array_append(map_entries(object), NULL)) AS (field, value)"
    )
    json_type = F.expr(
        """
        CASE substring_index(schema_of_variant(value), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'VOID' THEN 'null' ELSE 'number' END AS json_type"""
    )
    counts_df = materialize(
        entries_df.groupBy("field", json_type).agg(F.expr("count(*) AS n_lines"))
    )
    n_objects = sum(row.n_lines for row in counts_df.filter("field IS NULL").collect())
    n_absent = F.expr(f"{n_objects} - sum(n_lines) OVER (PARTITION BY field)")
    return counts_df.filter("field IS NOT NULL").withColumn("n_absent", n_absent)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its input ``split`` and ``slot``, an ID that is consecutive within the split."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "format_string('%s %020d', _metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS slot",
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS received_at",
        "value AS raw_line",
    )
    return repartition_small_scan(lines_df, "slot")


def _with_line_ids(materialized_df: DataFrame) -> DataFrame:
    offsets, next_line_id = [], 0
    for split, first_slot, n_lines in sorted(
        materialized_df.groupBy("split").agg(F.min("slot"), F.count("*")).collect()
    ):
        offsets.append((split, next_line_id - first_slot))
        next_line_id += n_lines
    joined_df = join_lookup(
        materialized_df,
        create_small_table(
            materialized_df.sparkSession, offsets, "split string, shift bigint"
        ),
        "split",
    )
    return joined_df.withColumn("line_id", F.expr("slot + shift")).drop(
        "split", "slot", "shift"
    )


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, expression: str
) -> DataFrame:
    """Add a column through a single-row generator so downstream filters do not re-evaluate the expression."""
    return df.selectExpr("*", f"explode(array({expression})) AS {output_col}")
