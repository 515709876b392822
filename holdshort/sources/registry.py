"""Parser for the aircraft registry: TSV files with CSV quoting, a header and four columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    get,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    struct,
    substring,
    when,
)

from holdshort.functions.evaluation import evaluate_once
from holdshort.functions.text import null_if_empty
from holdshort.operators.ordering import with_row_number
from holdshort.workspace import materialize

ATTRIBUTES = ("typecode", "operatoricao", "built")
COLUMNS = ("icao24", *ATTRIBUTES)

# A field is either unquoted or fully quoted, with inner quotes escaped by doubling. Possessive
# quantifiers keep matching time linear in the field length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^"\t\r\n]*+'
_RECORD = r"\A" + r"\t".join([f"(?:{_FIELD})"] * len(COLUMNS)) + r"\z"
_OPENS_QUOTE = rf'\A(?:(?:{_FIELD})\t){{0,{len(COLUMNS) - 1}}}"{_QUOTED_TEXT}\z'
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:\t(?:{_FIELD})){{0,{len(COLUMNS) - 1}}}\r?\z'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw records into ``line_id``, ``well_formed`` and four string columns, skipping headers.

    Empty fields and all fields of a malformed record are null. Only malformed records keep ``line_text``.
    Records are validated with a regex because Spark's CSV parser would silently repair stray quotes.
    """
    well_formed = col("line_text").rlike(_RECORD)
    fields = regexp_extract_all(concat("line_text", lit("\t")), lit(rf"({_FIELD})\t"))
    tokenized = lines.filter(col("line_no") != 1).withColumn(
        "fields", evaluate_once(when(well_formed, fields))
    )

    def unquote_field(index: int) -> Column:
        raw = get("fields", index)
        unescaped = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
        return null_if_empty(when(raw.startswith('"'), unescaped).otherwise(raw))

    return tokenized.select(
        "line_id",
        col("fields").isNotNull().alias("well_formed"),
        *(unquote_field(index).alias(name) for index, name in enumerate(COLUMNS)),
        when(col("fields").isNull(), col("line_text")).alias("line_text"),
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read registry files in parallel splits and parse their records with :func:`parse_lines`.

    Each line is a record unless it is part of a well-formed multiline record. An unterminated quote
    therefore invalidates only its own line and does not consume the following lines.
    """
    raw_lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        "value",
    )
    lines = with_row_number(
        raw_lines.orderBy("file_path", "file_block_start", "place"), "line_id"
    )
    multiline = materialize(_assemble_multiline_records(lines))
    single_line = lines.join(
        multiline.select(_explode_line_ids()), "line_id", "left_anti"
    )
    records = single_line.unionByName(
        multiline.withColumn("line_id", col("first_id")), allowMissingColumns=True
    )
    headers = lines.groupBy("file_path").agg(F.min("line_id").alias("header_id"))
    line_no = (col("line_id") - col("header_id") + 1).alias("line_no")
    return parse_lines(
        records.join(headers, "file_path").select("line_id", line_no, _line_text())
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble records that span from one line with an odd quote count to the next, sorting only those lines."""
    file_window = Window.partitionBy("file_path").orderBy("first_id")
    unbalanced = lines.filter(
        regexp_count("value", lit('"')) % 2 == 1
    ).withColumnRenamed("line_id", "first_id")
    pairs = unbalanced.withColumns(
        {
            "last_id": lead("first_id").over(file_window),
            "closing": lead("value").over(file_window),
        }
    )
    record_text = array_join(
        array_sort(collect_list(struct("line_id", "value")))["value"], "\n"
    )
    candidates = (
        pairs.filter(
            col("value").rlike(_OPENS_QUOTE) & col("closing").rlike(_CLOSES_QUOTE)
        )
        .select("first_id", "last_id", _explode_line_ids())
        .join(lines, "line_id")
        .groupBy("file_path", "first_id", "last_id")
        .agg(record_text.alias("value"))
        .filter(_line_text().rlike(_RECORD))
    )
    # A line that closes one record cannot open the next, so drop every second candidate in an overlapping chain.
    starts_chain = ~col("first_id").eqNullSafe(lag("last_id").over(file_window))
    numbered = candidates.withColumns(
        {"number": row_number().over(file_window), "starts_chain": starts_chain}
    )
    index_in_chain = col("number") - F.max(
        when(col("starts_chain"), col("number"))
    ).over(file_window)
    return (
        numbered.withColumn("void", index_in_chain % 2 == 1)
        .filter("NOT void")
        .select(*candidates.columns)
    )


def _explode_line_ids() -> Column:
    return explode(sequence("first_id", "last_id")).alias("line_id")


def _line_text() -> Column:
    return regexp_replace("value", r"\r\z", "").alias("line_text")
