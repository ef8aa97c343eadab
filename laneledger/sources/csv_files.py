"""Read and write CSV extracts. Most are spreadsheet exports with byte order marks, CRLF and doubled quotes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    shiftleft,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from laneledger.functions.columns import expand_struct_once, alias_columns
from laneledger.functions.text import regex_full_match, strip_trailing_cr
from laneledger.functions.times import read_date, read_time
from laneledger.sources import schemas
from laneledger.sources.csv_records import (
    QUOTED_FIELD_PATTERN,
    read_lines_without_header,
    read_records,
)

FIELD_AND_COMMA_PATTERN = f"({QUOTED_FIELD_PATTERN}|[^,]*+),"
BLANK_RECORD_PATTERN = '(?:"")?+(?:,(?:"")?+)*+'

# Spreadsheets pad lines with empty fields, so raise maxColumns to keep padding from failing the read.
HEADER_READ_OPTIONS = {"escape": '"', "multiLine": "true", "maxColumns": "1000000"}

# Maps the region spreadsheet's headers to schema column names.
REGION_HEADER_MAP = {
    "state": "state_name",
    "origin_st": "state_code",
    "region": "region_name",
}


def _with_parsed_fields(
    records_df: DataFrame, keep_empty_text: bool = False
) -> DataFrame:
    """Add a ``fields`` array of unquoted values, null if empty. A field with an unclosed quote ends at the next comma."""

    def parse_field(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"')
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        is_null = field.isin([""] if keep_empty_text else ["", '""'])
        return when(is_null, None).when(is_quoted, unquoted).otherwise(field)

    record = col("record")
    quote_aware_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(FIELD_AND_COMMA_PATTERN)),
        parse_field,
    )
    split_fields = transform(split(record, ","), lambda field: when(field != "", field))
    fields = when(record.contains('"'), quote_aware_fields).otherwise(split_fields)
    return records_df.select("*", expand_struct_once(struct(fields.alias("fields"))))


def _raise_parse_error(reason: str) -> Column:
    return raise_error(format_string(f"%s {reason}: %.1000s", "file", "record"))


def _cast_or_raise(text: Column, field: StructField) -> Column:
    if field.dataType == schemas.TEXT:
        return text
    parser = {DateType(): read_date, schemas.TIME: read_time}.get(field.dataType)
    value = parser(text) if parser else text.try_cast(field.dataType)
    return when(
        text != "",
        coalesce(value, _raise_parse_error(f"has an unreadable {field.name}")),
    )


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    headings: Mapping[str, str] | None = None,
    keep_empty_text: bool = False,
    keep_broken_lines: bool = False,
    ignore_extra_fields: bool = False,
) -> DataFrame:
    """Read CSV files into ``schema``, matching columns by header name regardless of order and case.

    Missing columns raise ``SchemaError`` immediately. A mismatched header or a value that cannot be cast fails the
    job at execution time with an error naming the file. Strings are preserved verbatim, including quoted newlines.
    Records with only empty fields are skipped, and empty fields beyond the header width are ignored.

    :param headings: mapping from CSV headers to schema column names, where they differ.
    :param keep_empty_text: read ``""`` as an empty string; only unquoted empty fields become null.
    :param keep_broken_lines: fill missing fields with null, and add a ``broken_line`` column with the raw text of
        lines with an unclosed quote and records with too many fields. Otherwise these malformed records fail the job.
    :param ignore_extra_fields: ignore fields beyond the header width even if they are not empty.
    """
    first_record = spark.read.options(**HEADER_READ_OPTIONS).csv(str(path)).first()
    header = [(header_name or "").lower() for header_name in first_record or ()]
    header_map = {
        header_name.lower(): name for header_name, name in (headings or {}).items()
    }
    column_names = [header_map.get(header_name, header_name) for header_name in header]
    if missing := [name for name in schema.names if name not in column_names]:
        raise schemas.SchemaError({str(path): missing})

    record = col("record")
    fields = col("fields")
    indices = list(map(column_names.index, schema.names))
    is_malformed = col("broken")
    if not ignore_extra_fields:
        is_malformed |= (
            array_join(F.slice(fields, len(header) + 1, size(fields)), "") != ""
        )
    if not keep_broken_lines:
        is_malformed |= size(fields) <= max(indices)
    file_header = transform(lit(indices), lambda index: lower(get(fields, index)))
    is_expected_header = ~is_malformed & (
        file_header == lit([header[index] for index in indices])
    )
    is_data_row = (
        when(
            col("is_header"),
            when(is_expected_header, False).otherwise(
                _raise_parse_error("has another header")
            ),
        )
        .when(~col("broken") & regex_full_match(record, BLANK_RECORD_PATTERN), False)
        .when(
            is_malformed,
            True if keep_broken_lines else _raise_parse_error("has a broken line"),
        )
        .otherwise(True)
    )
    columns = {
        field.name: _cast_or_raise(get(fields, index), field)
        for field, index in zip(schema, indices)
    }
    if keep_broken_lines:
        columns["broken_line"] = when(is_malformed, record)
    return (
        _with_parsed_fields(read_records(spark, path), keep_empty_text)
        .where(is_data_row)
        .select(*alias_columns(**columns))
    )


def as_field(field: StructField) -> Column:
    """Serialize a column as a CSV field, quoting only when needed and writing null as an empty field."""
    value = col(field.name)
    if field.dataType == schemas.TEXT:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        text = when(value.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(value)
    else:
        text = to_csv(
            struct(value),
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss"},
        )
    return when(value.isNull(), "").otherwise(text)


def write_records(
    records_df: DataFrame,
    header: str,
    output_dir: str,
    line_end: str = "\n",
    one_file: bool = False,
) -> None:
    """Write a column of serialized records to a new directory, with the header at the top of each file.

    With ``one_file``, records are still serialized in parallel; the single writer streams them without buffering.
    """
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    # Without the generator, Spark would assign IDs to in-memory rows before partitioning them into files.
    lines_df = records_df.toDF("line").select(expand_struct_once(struct("line")))
    if one_file:
        lines_df = lines_df.repartition(1)
    lines_df = lines_df.select(
        concat(when(is_first_in_partition, header + line_end).otherwise(""), "line")
    )
    if records_df.isEmpty():
        lines_df = records_df.sparkSession.range(1, numPartitions=1).select(lit(header))
    lines_df.write.option("maxRecordsPerFile", 0).text(
        str(output_dir), lineSep=line_end
    )


def write_extract(df: DataFrame, output_dir: str, line_end: str = "\n") -> None:
    """Write CSV files with headers to a new directory, with strings verbatim and UTC timestamps at second precision.

    Avoids Spark's CSV writer, which replaces line feeds inside fields with ``line_end``.
    """
    write_records(
        df.select(concat_ws(",", *map(as_field, df.schema))),
        ",".join(df.columns),
        output_dir,
        line_end,
    )


def read_bill_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a batch of finance extracts using the ``freight_bills`` schema."""
    return read_extract(spark, input_dir, schemas.FREIGHT_BILLS, keep_empty_text=True)


def read_status_extract(
    spark: SparkSession,
    input_dir: str,
    headings: Mapping[str, str] | None = None,
    *,
    ignore_extra_fields: bool = False,
) -> DataFrame:
    """Read status messages with all fields as strings, so that malformed IDs and timestamps can be identified."""
    string_schema = StructType(
        [StructField(name, schemas.TEXT) for name in schemas.STATUS_EVENTS.names]
    )
    return read_extract(
        spark,
        input_dir,
        string_schema,
        headings=headings,
        keep_broken_lines=True,
        ignore_extra_fields=ignore_extra_fields,
    )


def read_state_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read the region lookup using the ``state_regions`` schema."""
    return read_extract(spark, path, schemas.STATE_REGIONS, headings=REGION_HEADER_MAP)


def read_period_alignment(spark: SparkSession, path: str) -> DataFrame:
    """Read each fiscal week's aligned period from a CSV file with a header and rows like ``2024-2,P1``."""
    raw_df = spark.read.csv(
        str(path), "link string, prd string", header=True, mode="FAILFAST"
    )
    return raw_df.dropna(how="all").select(
        *alias_columns(
            fiscal_year=substring_index("link", "-", 1).cast("int"),
            fiscal_week=substring_index("link", "-", -1).cast("int"),
            aligned_period="prd",
        )
    )


def _parse_lane_fields(lines_df: DataFrame) -> DataFrame:
    records_df = lines_df.where(~col("line_text").isin("", "\r")).select(
        strip_trailing_cr("line_text").alias("record")
    )
    columns = (
        get("fields", index).alias(name)
        for index, name in enumerate(schemas.LANE_FILE_FIELDS.names)
    )
    return _with_parsed_fields(records_df).select(*columns)


def read_lane_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the first nine fields of each lane file line as strings, skipping headers and empty lines.

    Runs in a single pass with no shuffle, and large files are split across tasks.
    """
    return _parse_lane_fields(read_lines_without_header(spark, input_dir))


def split_lane_lines(lane_file_lines: DataFrame) -> DataFrame:
    """Parse lane files already landed as a table of lines, in the same way as ``read_lane_files``."""
    return _parse_lane_fields(lane_file_lines.where(col("line_no") != 1))
