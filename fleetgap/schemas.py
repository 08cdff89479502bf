"""Explicit schemas for every dataset the jobs read.

Registry, catalog and carrier files are positional text: every column is a
string, in file order, and codes stay text because leading zeros matter.
Feed JSON keeps the source spellings (field names there are case-sensitive),
and each reader renames to snake_case right after the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Current registrations, in file order (34 text columns).
REGISTRY_COLUMNS = [
    "n_number", "serial_number", "mfr_mdl_code", "eng_mfr_mdl", "year_mfr",
    "type_registrant", "name", "street", "street2", "city", "state", "zip_code",
    "region", "county", "country", "last_action_date", "cert_issue_date",
    "certification", "type_aircraft", "type_engine", "status_code", "mode_s_code",
    "fract_owner", "air_worth_date", "other_names1", "other_names2", "other_names3",
    "other_names4", "other_names5", "expiration_date", "unique_id", "kit_mfr",
    "kit_model", "mode_s_code_hex",
]

# Cancelled registrations, in file order (38 text columns).
DEREGISTERED_COLUMNS = [
    "n_number", "serial_number", "mfr_mdl_code", "status_code", "name",
    "street_mail", "street2_mail", "city_mail", "state_abbrev_mail", "zip_code_mail",
    "eng_mfr_mdl", "year_mfr", "certification", "region", "county_mail",
    "country_mail", "air_worth_date", "cancel_date", "mode_s_code", "indicator_group",
    "exp_country", "last_act_date", "cert_issue_date", "street_physical",
    "street2_physical", "city_physical", "state_abbrev_physical", "zip_code_physical",
    "county_physical", "country_physical", "other_names1", "other_names2",
    "other_names3", "other_names4", "other_names5", "kit_mfr", "kit_model",
    "mode_s_code_hex",
]

# Aircraft model catalog, in file order (11 text columns).
CATALOG_COLUMNS = [
    "code", "mfr", "model", "type_acft", "type_eng", "ac_cat", "build_cert_ind",
    "no_eng", "no_seats", "ac_weight", "speed",
]

# Carrier decode, in file order (13 text columns; the last name is spelled as
# the source declares it).
CARRIER_COLUMNS = [
    "airline_id", "carrier", "carrier_entity", "carrier_name", "unique_carrier",
    "unique_carrier_entity", "unique_carrier_name", "wac", "carrier_group",
    "carrier_group_new", "region", "start_date_source", "thru_date_sourc",
]

# Distinct-airframe extract (headerless file).
EXTRACT_COLUMNS = ["icao", "type", "op_icao"]


def text_schema(columns: list[str]) -> T.StructType:
    """All-string schema for a positional text file."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


REGISTRY_SCHEMA = text_schema(REGISTRY_COLUMNS)
DEREGISTERED_SCHEMA = text_schema(DEREGISTERED_COLUMNS)
CATALOG_SCHEMA = text_schema(CATALOG_COLUMNS)
CARRIER_SCHEMA = text_schema(CARRIER_COLUMNS)
EXTRACT_SCHEMA = text_schema(EXTRACT_COLUMNS)

# Flat transponder reports: (source key, column name, type). PosTime is epoch
# milliseconds in the source and becomes the wall-clock UTC pos_time column.
SIGHTING_FIELDS = [
    ("Id", "id", T.LongType()),
    ("Icao", "icao", T.StringType()),
    ("Bad", "bad", T.BooleanType()),
    ("Reg", "reg", T.StringType()),
    ("Call", "call", T.StringType()),
    ("CallSus", "call_sus", T.BooleanType()),
    ("Type", "type", T.StringType()),
    ("Mdl", "mdl", T.StringType()),
    ("CNum", "cnum", T.StringType()),
    ("Op", "op", T.StringType()),
    ("OpIcao", "op_icao", T.StringType()),
    ("Sqk", "sqk", T.StringType()),
    ("Species", "species", T.IntegerType()),
    ("Mil", "mil", T.BooleanType()),
    ("Cou", "cou", T.StringType()),
    ("Trt", "trt", T.IntegerType()),
    ("Year", "year", T.StringType()),
    ("PosTime", "pos_time", T.LongType()),
]

SIGHTING_JSON_SCHEMA = T.StructType(
    [T.StructField(src, typ, True) for src, _, typ in SIGHTING_FIELDS]
)

# Columns of a stored sightings table, in order.
SIGHTING_COLUMNS = [name for _, name, _ in SIGHTING_FIELDS] + ["date"]

# One aircraft entry of a feed response, as nested JSON text.
AIRCRAFT_ENTRY_FIELDS = [
    ("Id", "id", T.LongType()),
    ("Icao", "icao", T.StringType()),
    ("Bad", "bad", T.BooleanType()),
    ("Type", "type", T.StringType()),
    ("OpIcao", "op_icao", T.StringType()),
    ("Reg", "reg", T.StringType()),
    ("PosTime", "pos_time", T.LongType()),
]

AIRCRAFT_ENTRY_SCHEMA = T.StructType(
    [T.StructField(src, typ, True) for src, _, typ in AIRCRAFT_ENTRY_FIELDS]
)

# Feed responses (envelopes), source key -> column name. The aircraft and
# feed lists stay arrays of JSON text, parsed later by the flattening job.
SNAPSHOT_FIELDS = [
    ("lastDv", "last_dv", T.LongType()),
    ("totalAc", "total_ac", T.IntegerType()),
    ("src", "src", T.IntegerType()),
    ("showSil", "show_sil", T.BooleanType()),
    ("showFlg", "show_flg", T.BooleanType()),
    ("showPic", "show_pic", T.BooleanType()),
    ("flgW", "flg_w", T.IntegerType()),
    ("flgH", "flg_h", T.IntegerType()),
    ("shtTrlSec", "sht_trl_sec", T.IntegerType()),
    ("stm", "stm", T.LongType()),
    ("acList", "ac_list", T.ArrayType(T.StringType())),
    ("feeds", "feeds", T.ArrayType(T.StringType())),
    ("srcFeed", "src_feed", T.IntegerType()),
    ("configChanged", "config_changed", T.BooleanType()),
]

SNAPSHOT_JSON_SCHEMA = T.StructType(
    [T.StructField(src, typ, True) for src, _, typ in SNAPSHOT_FIELDS]
    + [T.StructField("date", T.StringType(), True)]
)

# A stored sightings table: feed fields, wall-clock UTC pos_time, feed day.
SIGHTING_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampNTZType() if name == "pos_time" else typ, True)
        for _, name, typ in SIGHTING_FIELDS
    ]
    + [T.StructField("date", T.StringType(), True)]
)

# A stored feed-responses table, snake_case names, feed day last.
SNAPSHOT_TABLE_SCHEMA = T.StructType(
    [T.StructField(name, typ, True) for _, name, typ in SNAPSHOT_FIELDS]
    + [T.StructField("date", T.StringType(), True)]
)

# Airline flight history.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flightdate", T.DateType(), True),
        T.StructField("uniquecarrier", T.StringType(), True),
        T.StructField("tailnum", T.StringType(), True),
        T.StructField("flightnum", T.LongType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
    ]
)

# A private receiver's decoded messages.
RECEIVER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("hexid", T.StringType(), True),
        T.StructField("seen_at", T.TimestampNTZType(), True),
        T.StructField("flight", T.StringType(), True),
        T.StructField("altitude", T.IntegerType(), True),
        T.StructField("squawk", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("messages", T.IntegerType(), True),
    ]
)

# Schema of each stored table, by table name.
TABLE_SCHEMAS = {
    "registry": REGISTRY_SCHEMA,
    "deregistered": DEREGISTERED_SCHEMA,
    "aircraft_catalog": CATALOG_SCHEMA,
    "carriers": CARRIER_SCHEMA,
    "sightings": SIGHTING_TABLE_SCHEMA,
    "feed_snapshots": SNAPSHOT_TABLE_SCHEMA,
    "flights": FLIGHT_SCHEMA,
    "receiver_log": RECEIVER_LOG_SCHEMA,
}
