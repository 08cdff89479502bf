"""The native rule expressions agree with a plain statement of the rules on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetgap.functions.normalize import manufacturer, model_family, model_group

# Pieces that trigger, half-trigger or defeat the rules, plus ordinary text.
MODEL_PIECES = ["EMB", "EMB-", "emb-", "7", "0", "3", "9", "DC-9", "DC9-15", "DC9", "DHC-8", "DHC-",
                "CL-", "CL-60", "CL-6", "-", " ", "A", "B", "LR", "(", ")", "é"]
MAKER_PIECES = ["BOEING", "boeing", "Boe", "ING", "DOUGLAS", "McDonnell ", "BOMBARDIER", "CESSNA",
                "EMBRAER", "CANADAIR", "AIRBUS", "THE ", " CO", " ", "é", "ß", "X"]


def family_rule(m):
    if m is None:
        return None
    if "EMB" in m:
        return m[:7] if re.match(r"EMB-[0-9]{3}", m) else m
    if re.search(r"7[0-9]7", m):
        return m[:3] if re.match(r"7[0-9]7", m) else m
    if "DC-9" in m:
        return "DC-9" if m.startswith("DC-9") else m
    if m == "DC9-15":
        return "DC-9"
    if "DHC-8" in m:
        return "DHC-8" if m.startswith("DHC-8") else m
    if "CL-60" in m:
        return m[:6] if re.match(r"CL-[0-9]{3}", m) else m
    return m


def maker_rule(x):
    if x is None:
        return None
    flags = re.IGNORECASE | re.ASCII
    if re.match("BOEING", x, flags):
        return "BOEING"
    for name in ("DOUGLAS", "BOMBARDIER", "CESSNA", "EMBRAER", "CANADAIR", "AIRBUS"):
        if re.search(name, x, flags):
            return name
    return x


GROUP_LENGTH = {"BOEING": 3, "DOUGLAS": 4, "BOMBARDIER": 4, "CESSNA": 3, "EMBRAER": 7, "AIRBUS": 4}


def group_rule(model, maker):
    n = GROUP_LENGTH.get(maker)
    return None if n is None or model is None else model[:n]


def texts(pieces):
    return st.one_of(st.none(), st.lists(st.sampled_from(pieces), max_size=6).map("".join))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(texts(MAKER_PIECES), texts(MODEL_PIECES)), min_size=50, max_size=150))
def test_rules_match_plain_statement(spark, rows):
    df = spark.createDataFrame(rows, "mfr string, model string")
    got = df.select(
        "mfr",
        "model",
        model_family("model").alias("family"),
        manufacturer("mfr").alias("maker"),
    ).withColumn("grp", model_group("model", "maker"))
    for r in got.collect():
        assert r.family == family_rule(r.model), r
        assert r.maker == maker_rule(r.mfr), r
        assert r.grp == group_rule(r.model, r.maker), r
