"""Readers for landed source extracts.

Extracts land as Parquet (one folder or file per table), CSV with a header,
or JSON records.  Each reader binds columns by name and casts them to the
declared schema, so column order in the files does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.session import published
from churnscope.sources.schemas import SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them; absent ones are null."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def extract_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "published": ".parquet", "csv": "", "json": ""}[fmt]
    return os.path.join(source_dir, table + suffix)


def read_extract(spark: SparkSession, source_dir: str, table: str,
                 fmt: str = "parquet") -> DataFrame:
    """One extract with its declared schema; "published" is the latest version of a bronze table."""
    schema = SCHEMAS[table]
    path = extract_path(source_dir, table, fmt)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema)
    if fmt == "published":
        return conform(published(spark, path), schema)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return read_json(spark, path, schema)
    raise ValueError(f"unknown format {fmt}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_text: str = "") -> DataFrame:
    """A UTF-8 CSV export with a header row; quoted fields may span lines.

    Fields that equal ``null_text`` are null. Where that isn't the empty text,
    empty fields stay empty.
    """
    reader = spark.read.option("nullValue", null_text)
    if null_text:
        reader = reader.option("emptyValue", "")
    raw = (reader.option("header", True).option("multiLine", True)
           .option("escape", '"').option("mode", "FAILFAST")
           .csv(path, schema=T.StructType(
               [T.StructField(f.name, T.StringType(), True) for f in sorted(
                   schema.fields, key=lambda f: f.name)])))
    return conform(raw, schema)


def read_json(spark: SparkSession, path: str, schema: T.StructType,
              multiline: bool = False) -> DataFrame:
    """JSON records (one per line, or one array when ``multiline``)."""
    raw = spark.read.schema(schema).option("multiLine", multiline).json(path)
    return conform(raw, schema)


def _responses(spark: SparkSession, path: str, part: str, record: T.StructType,
               multiline: bool) -> DataFrame:
    """The records in the array ``part`` of every landed response; a broken response fails the read."""
    response = T.StructType([T.StructField(part, T.ArrayType(record), True)])
    read = spark.read.schema(response).option("multiLine", multiline).option("mode", "FAILFAST")
    return read.json(path).select(F.inline(part))


def read_erp_pages(spark: SparkSession, path: str, table: str, fields: list[str] | None = None,
                   where: str | Column | None = None, multiline: bool = False) -> DataFrame:
    """Landed ERP API pages: objects holding a ``data`` array of records.

    One page a line, or one a file when ``multiline``. ``where`` keeps the
    records that fulfil it, by any column of the table; ``fields`` names the
    columns to return, all by default.
    """
    records = conform(_responses(spark, path, "data", SCHEMAS[table], multiline), SCHEMAS[table])
    if where is not None:
        records = records.where(where)
    return records.select(*fields) if fields else records


# CRM API field names mapped to extract columns (snake case, keys renamed).
CRM_FIELDS: dict[str, dict[str, str]] = {
    "crm_contacts": {"Id": "sf_contact_id", "FirstName": "first_name",
                     "LastName": "last_name", "Email": "email", "Phone": "phone",
                     "Description": "description", "LeadSource": "lead_source",
                     "CreatedDate": "created_date", "LastModifiedDate": "modified_date"},
    "crm_cases": {"Id": "sf_case_id", "ContactId": "sf_contact_id", "Subject": "subject",
                  "Type": "type", "Priority": "priority", "Status": "status",
                  "Origin": "origin", "Description": "description",
                  "CreatedDate": "created_date", "ClosedDate": "closed_date"},
    "crm_tasks": {"Id": "sf_task_id", "WhoId": "sf_contact_id", "Subject": "subject",
                  "Priority": "priority", "Status": "status",
                  "ActivityDate": "activity_date", "Description": "description"},
}


def read_crm_records(spark: SparkSession, path: str, table: str,
                     multiline: bool = False) -> DataFrame:
    """Landed CRM query responses: objects holding a ``records`` array.

    One response a line, or one a file when ``multiline``. What the API says
    about a record (``attributes``) is left out.
    """
    fields = CRM_FIELDS[table]
    record = T.StructType([T.StructField(k, T.StringType(), True) for k in fields])
    flat = _responses(spark, path, "records", record, multiline)
    return conform(flat.select(*[F.col(k).alias(v) for k, v in fields.items()]),
                   SCHEMAS[table])
