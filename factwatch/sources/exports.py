"""Read JSON Lines export files and parse them against an explicit schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    instr,
    json_array_length,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    schema_of_variant,
    when,
)

from factwatch.functions.amounts import is_unparseable, text_amount
from factwatch.functions.dates import real_date
from factwatch.functions.fences import select_without_pushdown
from factwatch.functions.platforms import is_listed

LOADED = "loaded"
LINE_KEY = ("file_name", "line_no")

# Read fields as strings so that a type mismatch rejects the line with a field-specific reason.
EXPORT_RECORD_SCHEMA = "data string, plataforma string, custo string"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into rows of `file_name`, `line_no` and `raw_line`.

    `file_name` is the full path, so files with the same name in different directories are distinct.
    Line numbers are computed per file block and then offset, which scales to files of any size.
    """
    block_key = ["file_name", "block_start"]
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = (
        lines_df.groupBy(*block_key)
        .count()
        .withColumn("skipped", running_count - col("count"))
    )
    block_line_no = row_number().over(Window.partitionBy(*block_key).orderBy("place"))
    return (
        lines_df.withColumn("place", monotonically_increasing_id())
        .join(offsets_df, block_key)
        .select(
            "file_name", (col("skipped") + block_line_no).alias("line_no"), "raw_line"
        )
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into an `outcome` and, if valid, its `data`, `plataforma` and `custo`.

    The outcome is the first failed check: `malformed` (not exactly one JSON object), `bad_date`
    or `bad_cost`. Otherwise it is `loaded`. A missing or null cost loads as null. Only rejected
    lines retain their `raw_line`.
    """
    line, record = col("raw_line"), col("record")
    parsed_json = from_json(
        line, f"{EXPORT_RECORD_SCHEMA}, _fault string", _STRICT_JSON_OPTIONS
    )
    fields_df = select_without_pushdown(
        lines_df.withColumn("record", parsed_json),
        *LINE_KEY,
        "raw_line",
        (_is_single_json_object(line) & record["_fault"].isNull()).alias("is_object"),
        real_date(record["data"]).alias("data"),
        _extract_platform(line, record["plataforma"]).alias("plataforma"),
        _extract_cost_text(line, record["custo"]).alias("cost_text"),
    ).withColumn("custo", text_amount(col("cost_text")))
    outcome = (
        when(~col("is_object"), "malformed")
        .when(col("data").isNull(), "bad_date")
        .when(is_unparseable(col("cost_text"), col("custo")), "bad_cost")
        .otherwise(LOADED)
    )
    return fields_df.select(
        *LINE_KEY,
        when(outcome != LOADED, col("raw_line")).alias("raw_line"),
        outcome.alias("outcome"),
        *(
            when(outcome == LOADED, col(name)).alias(name)
            for name in ("data", "plataforma", "custo")
        ),
    )


def loaded_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as typed fact rows."""
    return parsed_df.filter(col("outcome") == LOADED).drop("raw_line", "outcome")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and their outcome as `reason`."""
    rejected_df = parsed_df.filter(col("outcome") != LOADED)
    return rejected_df.select(*LINE_KEY, "raw_line", col("outcome").alias("reason"))


def _is_single_json_object(line: Column) -> Column:
    """Check whether a line that starts with valid JSON is one object with no trailing content.

    Spark ignores anything after a complete value, so two records with no newline between them
    would load as one. If the first closing brace is the last character, nothing can follow it.
    Otherwise the line, wrapped in brackets, must parse as a one-element array, and as a
    two-element array once another element is appended.
    """

    def count_elements(*suffixes: str) -> Column:
        return json_array_length(concat(lit("["), line, *map(lit, suffixes), lit("]")))

    ends_at_first_brace = instr(line, "}") == length(line)
    is_single_value = (count_elements() == 1) & (count_elements(",0") == 2)
    is_object = ltrim(line, lit(" \t\r\n")).startswith("{")
    return is_object & (ends_at_first_brace | is_single_value.eqNullSafe(True))


def _extract_platform(line: Column, platform: Column) -> Column:
    """Return the platform if it is a JSON string, else null. Listed platforms always qualify."""
    is_string = schema_of_variant(_extract_typed_field(line, "plataforma")) == "STRING"
    return when(is_listed(platform), platform).when(is_string, platform)


def _extract_cost_text(line: Column, cost_text: Column) -> Column:
    """Return the cost as a string, reparsing long numbers to preserve precision.

    A JSON number read as a string is only guaranteed to retain 15 significant digits.
    """
    exact_cost = when(
        line.rlike("[0-9.]{16}"), _extract_typed_field(line, "custo").cast("string")
    )
    return coalesce(exact_cost, cost_text)


def _extract_typed_field(line: Column, field_name: str) -> Column:
    """Extract a field as a VARIANT, preserving its JSON type.

    This reparses the line, so it is reserved for rare cases.
    """
    return from_json(line, f"{field_name} variant")[field_name]
