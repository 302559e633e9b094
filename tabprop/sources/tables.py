"""Declared schemas of the seven input tables and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CAMPAIGNS = _schema(
    ("campaign_id", LongType()), ("communication_type", StringType()),
    ("total_links", IntegerType()), ("no_of_internal_links", IntegerType()),
    ("no_of_images", IntegerType()), ("no_of_sections", IntegerType()),
    ("email_body", StringType()), ("subject", StringType()), ("email_url", StringType()))

EMAIL_SENDS = _schema(
    ("id", StringType()), ("user_id", LongType()), ("campaign_id", LongType()),
    ("send_date", StringType()), ("is_open", IntegerType()), ("is_click", IntegerType()),
    ("received_at", TimestampNTZType()))

PENDING_SENDS = _schema(
    ("id", StringType()), ("user_id", LongType()), ("campaign_id", LongType()),
    ("send_date", StringType()), ("received_at", TimestampNTZType()))

_PATIENT_FIELDS = (
    ("id", LongType()), ("gender", StringType()), ("age", DoubleType()),
    ("hypertension", IntegerType()), ("heart_disease", IntegerType()),
    ("ever_married", StringType()), ("work_type", StringType()),
    ("residence_type", StringType()), ("avg_glucose_level", DoubleType()),
    ("bmi", DoubleType()), ("smoking_status", StringType()))
PATIENTS = _schema(*_PATIENT_FIELDS, ("stroke", IntegerType()))
NEW_PATIENTS = _schema(*_PATIENT_FIELDS)

_LOAN_FIELDS = (
    ("loan_id", StringType()), ("gender", StringType()), ("married", StringType()),
    ("dependents", StringType()), ("education", StringType()),
    ("self_employed", StringType()), ("applicant_income", DoubleType()),
    ("coapplicant_income", DoubleType()), ("loan_amount", DoubleType()),
    ("loan_amount_term", DoubleType()), ("credit_history", DoubleType()),
    ("property_area", StringType()))
LOAN_APPS = _schema(*_LOAN_FIELDS, ("loan_status", StringType()))
NEW_LOAN_APPS = _schema(*_LOAN_FIELDS)

SCHEMAS: dict[str, StructType] = {
    "campaigns": CAMPAIGNS,
    "email_sends": EMAIL_SENDS,
    "pending_sends": PENDING_SENDS,
    "patients": PATIENTS,
    "new_patients": NEW_PATIENTS,
    "loan_apps": LOAN_APPS,
    "new_loan_apps": NEW_LOAN_APPS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    Floating-point NaN is turned into null on entry so that averages and
    threshold tests treat it as missing.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]
    if doubles:
        df = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})
    return df


MISSING = ("", "NA", "N/A", "NaN", "NULL", "n/a", "nan", "null")
WHOLE = r"^[+-]?\d+\z"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


# Files with line breaks in their text can't be split, so each is read by one task.
ROWS_PER_CSV_FILE = 50_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_CSV_FILE) -> None:
    """Write headed CSV files that keep text as it is, blanks at either end and line breaks included."""
    df.write.options(maxRecordsPerFile=rows_per_file, header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def inferred_types(df: DataFrame) -> dict[str, str]:
    """The type that fits all values of each text column: ``bigint``, else ``double``, else ``string``.

    A column without values is text. All columns are judged in one pass.
    """
    found = df.agg(*[
        F.when(F.bool_and(F.when(F.col(c).isNotNull(), F.col(c).rlike(WHOLE) & F.col(c).try_cast("bigint").isNotNull())),
               "bigint")
        .when(F.bool_and(F.col(c).rlike(NUMBER)), "double").otherwise("string").alias(c) for c in df.columns]).first()
    return found.asDict()


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             na_values: tuple[str, ...] = MISSING, multiline: bool = False) -> DataFrame:
    """Read headed CSV files whose missing values are written as ``na_values``.

    Every column is read as text, missing-value tokens become null, and the
    columns are then cast to ``schema``, or without one to the types that fit
    their values. Quoted fields may hold doubled quotes, commas and, with
    ``multiline``, newlines.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=multiline, mode="PERMISSIVE")
    if schema is not None:
        reader = reader.schema(StructType([StructField(f.name, StringType(), True) for f in schema.fields]))
    raw = reader.csv(path)
    df = raw.withColumns({c: F.when(~F.col(c).isin(*na_values), F.col(c)) for c in raw.columns})
    types = {f.name: f.dataType.simpleString() for f in schema} if schema is not None else inferred_types(df)
    return df.select([F.col(c).try_cast(t).alias(c) for c, t in types.items()])
