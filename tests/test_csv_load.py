"""Loading exported text files: byte order mark, blank identity column,
wrong header names, quoted separators and 0/1 flags."""

import os
import tempfile

from pyspark.sql import types as T

from woodshop.sources.csv_load import load_csv


def test_blank_ids_are_numbered_in_file_order_and_columns_bind_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "roles.csv")
    # Made-up rows for the test: a byte order mark, a misspelled header, an
    # empty id column, a quoted comma and 0/1 flags.
    text = "\ufeffrole_id,possition_nam,description,active\n,Manager,\"plans, signs off\",1\n,Joiner,cuts parts,0\n,Driver,,1"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    schema = T.StructType([
        T.StructField("role_id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()), T.StructField("active", T.BooleanType()),
    ])
    rows = load_csv(spark, path, schema, identity="role_id", flags=("active",),
                    defaults={"description": "-"}).orderBy("role_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Manager", "plans, signs off", True),
        (2, "Joiner", "cuts parts", False),
        (3, "Driver", "-", True),
    ]


def test_rows_are_numbered_by_file_name_whatever_the_files_sizes(spark):
    # Made-up rows for the test: blanks, quotes, commas and line breaks that must stay.
    values = [" a ", 'say ""x""', "b,c", "d\ne", "\u017b\u00f3\u0142w", "''", "x\r\ny"] + [f"v{i}" for i in range(500)]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    for cuts in ([0, 3, 500, 507], [0, 507], [0, 1, 2, 300, 507]):
        folder = tempfile.mkdtemp(prefix="run-")
        for k in range(len(cuts) - 1):
            with open(os.path.join(folder, f"part-{k}.csv"), "w", encoding="utf-8", newline="") as f:
                f.write("\ufeffid,wrong\n" + "".join(f',"{v}"\n' for v in values[cuts[k] : cuts[k + 1]]))
        rows = load_csv(spark, folder, schema, identity="id").orderBy("id").collect()
        assert [tuple(r) for r in rows] == [(i + 1, v.replace('""', '"')) for i, v in enumerate(values)]
