"""Text rules: model families, manufacturers, model groups, type labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetgap.functions.keys import code_prefix, tail_number
from fleetgap.functions.normalize import aircraft_type_label, manufacturer, model_family, model_group
from fleetgap.operators.catalog import fixed_wing

# Made-up catalog rows, one or more per rule, with the expected
# (mfr, model, family, normalized manufacturer, model group).
CATALOG_CASES = [
    ("BOEING", "737-3H4", "737", "BOEING", "737"),
    ("Boeing Company", "757-232", "757", "BOEING", "757"),
    ("THE BOEING CO", "767-332", "767", "THE BOEING CO", None),
    ("BOMBARDIER INC", "CL-600-2B19", "CL-600", "BOMBARDIER", "CL-6"),
    ("CANADAIR LTD", "CL-601-3A", "CL-601", "CANADAIR", None),
    ("MCDONNELL DOUGLAS", "DC-9-82(MD-82)", "DC-9", "DOUGLAS", "DC-9"),
    ("DOUGLAS", "DC9-15", "DC-9", "DOUGLAS", "DC9-"),
    ("EMBRAER S A", "EMB-145LR", "EMB-145", "EMBRAER", "EMB-145"),
    ("EMBRAER", "EMB-120ER", "EMB-120", "EMBRAER", "EMB-120"),
    ("EMBRAER", "EMB 135", "EMB 135", "EMBRAER", "EMB 135"),
    ("BOMBARDIER CANADAIR", "DHC-8-402", "DHC-8", "BOMBARDIER", "DHC-"),
    ("AIRBUS INDUSTRIE", "A320-232", "A320-232", "AIRBUS", "A320"),
    ("REIMS CESSNA", "172S", "172S", "CESSNA", "172"),
    ("CANADAIR", "CL-215", "CL-215", "CANADAIR", None),
    ("BOEING", "B737-800", "B737-800", "BOEING", "B73"),
    ("DOUGLAS", "DC-9-717", "DC-9-717", "DOUGLAS", "DC-9"),
    ("BOEING", "737 EMB", "737 EMB", "BOEING", "737"),
    ("PIPER", None, None, "PIPER", None),
    ("BOEING", "737-7H4", "737", "BOEING", "737"),
    # text that must stay unchanged: no rule matches at the start, or case differs
    ("CANADAIR", "CL-215-1A10", "CL-215-1A10", "CANADAIR", None),
    ("EMBRAER", "emb-145lr", "emb-145lr", "EMBRAER", "emb-145"),
    ("DOUGLAS", " DC9-15", " DC9-15", "DOUGLAS", " DC9"),
    ("DOUGLAS", "DC9-15 ", "DC9-15 ", "DOUGLAS", "DC9-"),
    ("boeing of canada", "7E7", "7E7", "BOEING", "7E7"),
    (None, "CL-604", "CL-604", None, None),
]


def test_model_family_manufacturer_and_group(spark):
    df = spark.createDataFrame(
        [(m, md) for m, md, *_ in CATALOG_CASES], "mfr string, model string"
    )
    got = df.select(
        "mfr",
        "model",
        model_family("model").alias("family"),
        manufacturer("mfr").alias("mfr_norm"),
    ).withColumn("model_group", model_group("model", "mfr_norm"))
    rows = [tuple(r) for r in got.collect()]
    assert rows == [tuple(c) for c in CATALOG_CASES]


def test_rules_are_idempotent(spark):
    df = spark.createDataFrame(
        [(m, md) for m, md, *_ in CATALOG_CASES], "mfr string, model string"
    )
    once = df.select(manufacturer("mfr").alias("m"), model_family("model").alias("f"))
    twice = once.select(manufacturer("m").alias("m2"), "m")
    assert twice.filter(~F.col("m2").eqNullSafe(F.col("m"))).count() == 0
    families_once = once.select("f").collect()
    families_twice = once.select(model_family("f").alias("f")).collect()
    assert families_once == families_twice


def test_type_labels_never_fail(spark):
    df = spark.createDataFrame([("4",), ("5",), ("9",), ("H",), (None,), (" 4",), ("10",)], "t string")
    got = [r[0] for r in df.select(aircraft_type_label("t")).collect()]
    assert got == [
        "Fixed wing single engine", "Fixed wing multi engine", "Gyroplane", None, None, None, None
    ]


def test_fixed_wing_compares_text(spark):
    df = spark.createDataFrame([("4",), ("5",), ("6",), ("H",), (None,)], "type_acft string")
    assert sorted(r[0] for r in fixed_wing(df).collect()) == ["4", "5"]


def test_tail_number_and_prefix(spark):
    df = spark.createDataFrame([("12   ", "0512345"), (None, None), (" 7AB ", "123")], "n string, c string")
    got = [tuple(r) for r in df.select(tail_number("n"), code_prefix("c")).collect()]
    assert got == [("N12", "05123"), (None, None), ("N7AB", "123")]
