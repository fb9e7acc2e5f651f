"""Column lists, types and storage limits of the offer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 stored offer columns, in storage order, with their types.
OFFER_FIELDS = [
    ("surface", "decimal(5,2)"),
    ("num_rooms", "tinyint"),
    ("market", "string"),
    ("building_type", "string"),
    ("year_built", "smallint"),
    ("floor_num", "tinyint"),
    ("num_building_floors", "tinyint"),
    ("building_material", "string"),
    ("heating", "string"),
    ("rent", "decimal(6,2)"),
    ("windows", "string"),
    ("finishing_state", "string"),
    ("ownership", "string"),
    ("available_from", "date"),
    ("link", "string"),
    ("district", "string"),
    ("borough", "string"),
    ("street", "string"),
    ("offer_title", "string"),
    ("price", "decimal(10,2)"),
    ("upload_date", "timestamp_ntz"),
]
OFFER_COLUMNS = [name for name, _ in OFFER_FIELDS]
OFFER_STRING_COLUMNS = [name for name, t in OFFER_FIELDS if t == "string"]
HISTORY_COLUMNS = ["id", *OFFER_COLUMNS]

# Storage limits of the text columns, in characters.
TEXT_LIMITS = {
    "market": 20,
    "building_type": 40,
    "building_material": 20,
    "heating": 20,
    "windows": 20,
    "finishing_state": 30,
    "ownership": 50,
    "link": 200,
    "district": 30,
    "borough": 30,
    "street": 60,
    "offer_title": 100,
}

# Stored numeric types of the parsed overview values.
NUMERIC_TYPES = {
    "surface": "decimal(5,2)",
    "rent": "decimal(6,2)",
    "price": "decimal(10,2)",
    "num_rooms": "tinyint",
    "floor_num": "tinyint",
    "num_building_floors": "tinyint",
    "year_built": "smallint",
}

# The fourteen overview labels of an offer page and the columns they fill.
OVERVIEW_LABELS = [
    ("surface", "Powierzchnia"),
    ("num_rooms", "Liczba pokoi"),
    ("market", "Rynek"),
    ("building_type", "Rodzaj zabudowy"),
    ("year_built", "Rok budowy"),
    ("floor_num", "Piętro"),
    ("num_building_floors", "Liczba pięter"),
    ("building_material", "Materiał budynku"),
    ("heating", "Ogrzewanie"),
    ("rent", "Czynsz"),
    ("windows", "Okna"),
    ("finishing_state", "Stan wykończenia"),
    ("ownership", "Forma własności"),
    ("available_from", "Dostępne od"),
]
# A label some offers carry that is never stored.
DROPPED_LABEL = "Obsługa zdalna"

# Used when the history is empty: the first id handed out is one above it.
EMPTY_HISTORY_MAX_ID = 1008


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "tinyint": T.ByteType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a SQL type name used in this module."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def offer_schema(with_id: bool = False, with_batch: bool = False) -> T.StructType:
    fields = []
    if with_batch:
        fields.append(T.StructField("batch_id", T.LongType()))
    if with_id:
        fields.append(T.StructField("id", T.LongType()))
    fields += [T.StructField(n, spark_type(t)) for n, t in OFFER_FIELDS]
    return T.StructType(fields)
