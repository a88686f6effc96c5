"""Small hand-made tables written as Parquet with the declared schemas."""

import tempfile

from woodshop.sources.schemas import LOG_SCHEMAS, SCHEMAS


def write_tables(spark, **tables):
    """Write every table (missing ones empty) into a fresh folder; rows are
    dicts, absent fields are null."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name, schema in (SCHEMAS | LOG_SCHEMAS).items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def codes(list_name, *pairs, **extra):
    return [{"list_name": list_name, "code_id": i, "code_name": n, **extra} for i, n in pairs]
