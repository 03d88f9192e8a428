"""Headered CSV files of posts: lossless writing and reading, typed reads,
type inference and quarantining of bad records.

Dialect: comma-separated, one header line per file, every non-null field in
double quotes with inner quotes doubled, null as an empty unquoted field.
Records may span lines.  Spark's CSV reader handles this dialect when told
that records are multi-line and quotes are escaped by doubling; its writer,
however, rewrites carriage returns inside quoted fields, so files are
written here as text lines built by a JVM-side expression.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, _TS_FORMAT)
    elif isinstance(dtype, T.StringType):
        text = c
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).otherwise(quoted)


def csv_lines(df: DataFrame) -> DataFrame:
    """One CSV record per row, in a single string column ``value``."""
    fields = [_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def _header_line(names: list[str]) -> str:
    return ",".join('"' + n.replace('"', '""') + '"' for n in names)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headered CSV files (replacing ``path``).

    Each task writes one file; the first record of a task carries the header
    line in front.  A table without rows has no files with a header.
    """
    header = _header_line(df.columns)
    # The low 33 bits of this id count the rows of one task.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = csv_lines(df).select(F.when(first, F.concat(F.lit(header + "\n"), "value")).otherwise(F.col("value")).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def _reader(spark: SparkSession, empty: str):
    """A reader of this dialect; ``empty`` stands for quoted empty fields, which would else read as null."""
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("emptyValue", empty).option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def _unmark(df: DataFrame, empty: str) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def read_csv_strings(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Every column as text, names from the header (or ``schema`` of strings)."""
    empty = uuid.uuid4().hex  # in no field
    r = _reader(spark, empty)
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", False)
    return _unmark(r.csv(path), empty)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read under a declared schema: fields are read as text, then converted."""
    raw = read_csv_strings(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    return raw.select(*[convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


_WHOLE = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def convert(text: Column, dtype: T.DataType) -> Column:
    """Text to ``dtype``; values that do not parse become null."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(_WHOLE), text.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(_NUMBER), text.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(text) == "true", F.lit(True)).when(F.lower(text) == "false", F.lit(False))
    return text.try_cast(dtype)


def label_fields(raw: DataFrame, label: str = "label") -> DataFrame:
    """Typed label (whole number in 32-bit range, outer white space removed)
    and ``label_invalid`` for present labels that are not such numbers."""
    from botsift.functions.labels import label_as_int, label_is_invalid

    return raw.withColumn("label_invalid", label_is_invalid(label)).withColumn(label, label_as_int(label))


def infer_types(df: DataFrame) -> DataFrame:
    """(position, column_name, inferred_type) from every value of text columns.

    bigint when every non-null value is a whole number in 64-bit range,
    double when every one is a number, boolean when all are true/false, else
    string (also for columns with only nulls).  One aggregation pass.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(_WHOLE) & v.try_cast("bigint").isNotNull()).alias(f"w{i}"),
            F.count_if(v.rlike(_NUMBER)).alias(f"d{i}"),
            F.count_if(F.lower(v).isin("true", "false")).alias(f"b{i}"),
        ]
    wide = df.agg(*aggs)
    out = []
    for i, c in enumerate(df.columns):
        n, w, d, b = (F.col(f"{p}{i}") for p in "nwdb")
        t = (F.when(n == 0, "string").when(w == n, "bigint").when(d == n, "double").when(b == n, "boolean")
             .otherwise("string"))
        out.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), t.alias("inferred_type")))
    return wide.select(F.inline(F.array(*out)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record, exactly as it stands in the files, as column ``record``.

    Spark keeps the text of records that do not fit the schema; a date format
    that no field follows makes that all of them.
    """
    reader = _reader(spark, uuid.uuid4().hex).option("timestampFormat", f"'{uuid.uuid4().hex}'")
    rows = reader.option("columnNameOfCorruptRecord", "record").schema("first TIMESTAMP, record STRING").csv(path)
    return rows.select(F.coalesce("record", F.col("first").cast("string"), F.lit("")).alias("record"))


def parse_records(records: DataFrame, names: list[str]) -> DataFrame:
    """``records`` with the fields of each ``record`` as text columns; missing fields are null, surplus ones ignored."""
    empty = uuid.uuid4().hex
    options = {"quote": '"', "escape": '"', "multiLine": "true", "emptyValue": empty, "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = ", ".join(f"`{n}` STRING" for n in names)
    parsed = records.select("record", F.from_csv("record", fields, options).alias("_f"))
    return _unmark(parsed.select("record", "_f.*"), empty)


def ingest_csv(spark: SparkSession, src: str, out: str, schema: T.StructType, required: list[str],
               partition_by: str | None = None) -> DataFrame:
    """Read CSV files under ``schema``; quarantine bad records; write good ones as Parquet.

    A record is bad when a ``required`` field is missing or does not parse.
    ``out/quarantine`` holds the text of each bad record as it stood in its
    file (column ``record``), ``out/table`` the good rows and ``out/counts``
    the numbers of good and bad records.  Outputs are replaced on a re-run.
    Returns the good rows.

    The files are parsed once: the executors keep the typed rows on their disks
    until both outputs are written, and the writes count their own rows.

    With ``partition_by`` (a text column) the table has a folder per value,
    ``(empty)`` for the empty text.  Folder names cannot tell all values apart,
    so the exact one is stored as ``<partition_by>_value``.
    """
    names = schema.fieldNames()
    parsed = parse_records(read_records(spark, src), names)
    typed = parsed.select("record", *[convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    bad = F.lit(False)
    for r in required:
        bad = bad | F.col(r).isNull()
    # Only bad records need their text.
    rows = typed.select(*names, F.when(bad, F.col("record")).alias("record")).persist(StorageLevel.DISK_ONLY)
    n_good, n_bad = Observation(), Observation()
    good, stored = rows.where(F.col("record").isNull()).select(*names).observe(n_good, F.count("*").alias("n")), list(schema.fields)
    if partition_by:
        exact = f"{partition_by}_value"
        good = good.withColumn(exact, F.col(partition_by)).withColumn(
            partition_by, F.when(F.col(exact) == "", "(empty)").otherwise(F.col(exact)))
        stored = [T.StructField(exact, f.dataType) if f.name == partition_by else f for f in stored]
    try:
        rows.where(F.col("record").isNotNull()).select("record").observe(n_bad, F.count("*").alias("n")).write.mode("overwrite").parquet(f"{out}/quarantine")
        good.write.mode("overwrite").partitionBy(*([partition_by] if partition_by else [])).parquet(f"{out}/table")
    finally:
        rows.unpersist()
    counts = [F.lit(n.get["n"]).cast("bigint").alias(name) for name, n in (("good", n_good), ("bad", n_bad))]
    spark.range(1).select(*counts).write.mode("overwrite").parquet(f"{out}/counts")
    table = spark.read.schema(T.StructType(stored)).parquet(f"{out}/table")
    return table.select(*[F.col(f.name).alias(n) for f, n in zip(stored, names, strict=True)])
