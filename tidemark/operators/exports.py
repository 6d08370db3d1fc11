"""Weekly channel CSV exports, stored as one row per physical line.

Files are ``<brand>/<channel>/<upload date>.csv`` and may be uploaded again
under the same path with restated figures.  Lines are split and validated
with built-in string and regex functions (no Python on the executors); a
bad line is set aside with a reason and never stops the job.  Of the valid
lines for one brand, channel and day, the latest upload wins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import csv_fields

FIELD_COUNT = 1 + len(schemas.EXPORT_MEASURES)
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COUNT_TEXT = r"^[0-9]+\z"
SPEND_TEXT = r"^[0-9]+(\.[0-9]{1,2})?\z"
EXPORT_REASONS = ["field_count", "bad_date", "bad_number"]


def path_parts(file_path: str = "file_path") -> list[Column]:
    """brand, channel and the upload date named by the file; null where the path is too short."""
    parts = F.split(F.col(file_path), "/", -1)
    name = F.get(parts, F.lit(2))
    return [
        F.get(parts, F.lit(0)).alias("brand"),
        F.get(parts, F.lit(1)).alias("channel"),
        F.try_to_date(F.regexp_extract(name, r"^(.*)\.csv$", 1), "yyyy-MM-dd").alias(
            "upload_date"
        ),
    ]


def _clean_line() -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.when(F.col("line_number") == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(
        no_cr
    )


def _measure_type(measure: str):
    return schemas.SPEND if measure == "spend" else "bigint"


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not the header, not empty) with their fields and a ``reason``.

    ``reason`` is null for a valid line; otherwise the first of
    field_count, bad_date and bad_number that applies.
    """
    cleaned = lines.select(
        "file_path", "uploaded_at", "line_number", "line", _clean_line().alias("_text")
    ).where((F.col("line_number") != 1) & (F.col("_text") != ""))
    # Split each line once: a one-row generator stops the optimizer from
    # copying the split into every check that reads the fields.
    fields = F.explode(F.array(csv_fields(F.col("_text"))))
    with_fields = cleaned.select("*", *path_parts(), fields.alias("_f"))
    f = F.col("_f")
    date_text = f[0]
    date_ok = date_text.rlike(DATE_TEXT) & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()

    def bad(i: int, measure: str) -> Column:
        """Not a number, or one too large for its column."""
        v = f[i]
        pattern = SPEND_TEXT if measure == "spend" else COUNT_TEXT
        return (v != "") & (~v.rlike(pattern) | v.try_cast(_measure_type(measure)).isNull())

    number_bad = reduce(or_, [bad(i + 1, m) for i, m in enumerate(schemas.EXPORT_MEASURES)])
    reason = (
        F.when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
        .when(~date_ok, F.lit("bad_date"))
        .when(number_bad, F.lit("bad_number"))
    )
    return with_fields.withColumn("reason", reason)


def export_rejects(split: DataFrame) -> DataFrame:
    """Every data line that fails validation, unchanged, with its reason."""
    return split.where(F.col("reason").isNotNull()).select(
        "file_path", "uploaded_at", "line_number", "line", "reason"
    )


DAILY_COLUMNS = ["brand", "channel", "date", *schemas.EXPORT_MEASURES, "file_path", "uploaded_at"]
TYPED_COLUMNS = [*DAILY_COLUMNS, "line_number"]


def checked_lines(split: DataFrame) -> DataFrame:
    """Every data line with its typed values, its text, its ``reason`` and whether it is ``valid``."""
    f = F.col("_f")

    def measure(i: int, name: str) -> Column:
        v = F.get(f, F.lit(i))
        return F.when(v != "", v).try_cast(_measure_type(name)).alias(name)

    return split.select(
        "brand",
        "channel",
        F.try_to_date(F.get(f, F.lit(0)), "yyyy-MM-dd").alias("date"),
        *[measure(i + 1, m) for i, m in enumerate(schemas.EXPORT_MEASURES)],
        "file_path",
        "uploaded_at",
        "line_number",
        "line",
        "reason",
        F.col("reason").isNull().alias("valid"),
    )


def typed_lines(split: DataFrame) -> DataFrame:
    """Valid lines as typed daily rows; every version of a day is kept."""
    return checked_lines(split).where("valid").select(*TYPED_COLUMNS)


def latest_rows(typed: DataFrame, keys: list[str] = ["brand", "channel", "date"]) -> DataFrame:
    """One row per ``keys``: the latest upload, then the highest line number.

    An aggregation (max over an ordered struct) with partial aggregation,
    so a day restated many times is combined in each task before the shuffle.
    """
    value_cols = [c for c in DAILY_COLUMNS if c not in keys]
    best = F.max(
        F.struct(
            F.col("uploaded_at").alias("_u"),
            F.col("line_number").alias("_l"),
            F.col("file_path").alias("_p"),
            *[F.col(c) for c in value_cols],
        )
    ).alias("_best")
    out = typed.groupBy(*keys).agg(best)
    unpacked = out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])
    return unpacked.select(*DAILY_COLUMNS, *[k for k in keys if k not in DAILY_COLUMNS])


def export_restatements(typed: DataFrame) -> DataFrame:
    """Days with at least two valid lines whose seven measures are not all the same."""
    per_version = typed.groupBy("brand", "channel", "date", *schemas.EXPORT_MEASURES).agg(
        F.count("*").alias("_n"),
        F.min("uploaded_at").alias("_first"),
        F.max("uploaded_at").alias("_last"),
    )
    return (
        per_version.groupBy("brand", "channel", "date")
        .agg(
            F.sum("_n").cast("bigint").alias("lines"),
            F.count("*").cast("bigint").alias("versions"),
            F.min("_first").alias("first_upload"),
            F.max("_last").alias("last_upload"),
        )
        .where((F.col("lines") >= 2) & (F.col("versions") > 1))
    )


def late_uploads(lines: DataFrame) -> DataFrame:
    """File versions uploaded on a later UTC day than the date in their name."""
    versions = lines.select("file_path", "uploaded_at").distinct()
    with_parts = versions.select("file_path", "uploaded_at", *path_parts())
    days_late = F.datediff(F.to_date("uploaded_at"), F.col("upload_date"))
    return with_parts.where(days_late > 0).select(
        "file_path", "uploaded_at", "brand", "channel", "upload_date",
        days_late.cast("int").alias("days_late"),
    )
