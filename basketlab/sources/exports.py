"""CSV order export files, landed one row per line as raw windows-1252 bytes.

Each file carries its own header. Fields bind by header name, so files that
order or case their columns differently still line up. Lines whose field
count differs from their header's are kept aside as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.functions.text import strip_ws
from basketlab.operators.joins import broadcast_if_small
from basketlab.session import materialize

# The seven fields of an export record, as the rest of the job names them.
EXPORT_FIELDS = ("order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
                 "days_since_prior_order", "order_detail")


def _cp1252_c1_table() -> tuple[str, str]:
    """Latin-1 decoding differs from windows-1252 only in bytes 0x80-0x9F.

    Returns the Latin-1 characters of those bytes and their windows-1252
    characters; the five bytes windows-1252 leaves undefined map to themselves.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        src.append(chr(b))
        try:
            dst.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            dst.append(chr(b))
    return "".join(src), "".join(dst)


_C1_SRC, _C1_DST = _cp1252_c1_table()

# One CSV field, preceded by its comma: a quoted field (quotes doubled inside)
# that ends at a comma or the end of the line, or an unquoted run of text. The
# possessive runs keep the matcher from recursing, however long the field is.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in a folder: file_name, landed_at, line_no and the raw bytes.

    Large files are read in splits. A line's number is the count of lines in
    its file's earlier splits plus its place in its own, so no file has to go
    through one task. The lines are checkpointed first, since another scan may
    be split elsewhere. The file's last write counts as its landing time.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    written = F.to_utc_timestamp("_metadata.file_modification_time", F.current_timezone())
    rows = materialize(text.select(
        # The name comes percent-encoded, but with a plus sign left as it is.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        written.cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("row"), F.col("value").cast("binary").alias("line")))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (rows.groupBy("file_name", "split")
              .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select("file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0))
                                             - F.col("first")).alias("shift")))
    without_return = F.expr("CASE WHEN substring(line, -1, 1) = X'0D' "
                            "THEN substring(line, 1, length(line) - 1) ELSE line END")
    return rows.join(broadcast_if_small(splits), ["file_name", "split"]).select(
        "file_name", "landed_at", (F.col("row") + F.col("shift")).cast("int").alias("line_no"),
        without_return.alias("line"))


def decode_cp1252(raw: Column) -> Column:
    """Decode windows-1252 bytes to text, inside the JVM."""
    text = F.decode(raw, "ISO-8859-1")
    # Few lines hold such a character, and finding one costs less than translating them all.
    return F.when(text.rlike("[\\x80-\\x9f]"), F.translate(text, _C1_SRC, _C1_DST)).otherwise(text)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes and unquote the fields."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.when(F.contains(line, F.lit('"')), F.transform(fields, unquote)).otherwise(F.split(line, ",", -1))


def decoded_export_lines(exports: DataFrame) -> DataFrame:
    """file_name, landed_at, line_no and the decoded text of every landed line."""
    return exports.select("file_name", "landed_at", "line_no",
                          decode_cp1252(F.col("line")).alias("text"))


def export_records(exports: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its fields bound by the file's header.

    Columns: source (the file name), landed_at, line_no, text, fields,
    malformed (field count differs from the header's) and the seven export
    fields as written. The header side holds one row per file and is broadcast
    after a check of its size, so that lines aren't shuffled by file.
    """
    lines = decoded_export_lines(exports)
    headers = (lines.filter(F.col("line_no") == 0)
               .select("file_name",
                       F.transform(split_csv_line(F.col("text")),
                                   lambda h: F.lower(strip_ws(h))).alias("header")))
    body = (lines.filter((F.col("line_no") != 0) & (F.col("text") != ""))
            .withColumn("fields", split_csv_line(F.col("text"))))
    joined = body.join(broadcast_if_small(headers), "file_name", "left")
    malformed = F.col("header").isNull() | (F.size("fields") != F.size("header"))
    bound = [F.when(~malformed,
                    F.get(F.col("fields"), F.array_position(F.col("header"), name) - 1))
             .alias(name) for name in EXPORT_FIELDS]
    return joined.select(F.col("file_name").alias("source"), "landed_at", "line_no", "text",
                         malformed.alias("malformed"), *bound)


def export_csv_scan(exports: DataFrame) -> DataFrame:
    """Parsed export records, binding columns by header name; malformed lines left out."""
    return (export_records(exports).filter(~F.col("malformed"))
            .select("source", "line_no", *EXPORT_FIELDS))
