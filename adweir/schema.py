"""Schemas for impressions, raw log records, the landing bucket and the processed-files ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# The columns of the impression table, in stored order, with their types and length limits.
DECLARED_TYPES: dict[str, DataType] = {
    "time": TIMESTAMP,
    "advertiserid": INT,
    "orderid": BIGINT,
    "lineitemid": BIGINT,
    "creativeid": BIGINT,
    "creativeversion": INT,
    "creativesize": VarcharType(10),
    "adunitid": BIGINT,
    "countryid": INT,
    "regionid": INT,
    "metroid": INT,
    "cityid": INT,
    "browserid": INT,
    "osid": INT,
    "osversion": VarcharType(256),
    "timeusec2": BIGINT,
    "keypart": VarcharType(255),
    "product": VarcharType(255),
    "requestedadunitsizes": VarcharType(255),
    "bandwidthgroupid": INT,
    "mobiledevice": BOOLEAN,
    "iscompanion": BOOLEAN,
    "devicecategory": VarcharType(20),
    "activevieweligibleimpression": BOOLEAN,
    "mobilecarrier": VarcharType(255),
    "estimatedbackfillrevenue": DOUBLE,
    "gfpcontentid": BIGINT,
    "postalcodeid": INT,
    "bandwidthid": INT,
    "mobilecapability": BOOLEAN,
    "videoposition": VarcharType(20),
    "podposition": INT,
    "videofallbackposition": VarcharType(20),
    "isinterstitial": BOOLEAN,
    "eventtimeusec2": BIGINT,
    "eventkeypart": VarcharType(255),
    "yieldgroupcompanyid": BIGINT,
    "requestlanguage": VarcharType(10),
    "dealid": VarcharType(255),
    "sellerreserveprice": DOUBLE,
    "dealtype": VarcharType(20),
    "adxaccountid": BIGINT,
    "buyer": VarcharType(255),
    "advertiser": VarcharType(255),
    "anonymous": BOOLEAN,
    "impressionid": VarcharType(255),
}

# The composite key that uniquely identifies an impression.
KEY = ["orderid", "lineitemid", "keypart"]

# Fields present in log files but not stored in the table.
DROPPED_FIELDS = ["domain", "audiencesegmentids", "publisherprovidedid"]

REVENUE = "estimatedbackfillrevenue"
COLUMNS = list(DECLARED_TYPES)
VALUE_COLUMNS = [name for name in COLUMNS if name not in KEY]
FLAGS = [name for name, data_type in DECLARED_TYPES.items() if data_type == BOOLEAN]
RAW_FIELDS = COLUMNS + DROPPED_FIELDS
REQUIRED_FIELDS = ["time", *KEY, *FLAGS]


def get_max_lengths(declared_types: Mapping[str, DataType]) -> dict[str, int]:
    """Return the maximum length of each VARCHAR column."""
    return {
        name: data_type.length
        for name, data_type in declared_types.items()
        if isinstance(data_type, VarcharType)
    }


def get_storage_types(declared_types: Mapping[str, DataType]) -> dict[str, DataType]:
    """Replace VARCHAR types with STRING. Lengths are validated on load, not by storage."""
    return {**declared_types, **dict.fromkeys(get_max_lengths(declared_types), TEXT)}


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns from keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MAX_LENGTHS = get_max_lengths(DECLARED_TYPES)
COLUMN_TYPES = get_storage_types(DECLARED_TYPES)
IMPRESSION_SCHEMA = struct_of(**COLUMN_TYPES)
DELIVERY_SCHEMA = struct_of(**COLUMN_TYPES, received_at=TIMESTAMP)
RAW_SCHEMA = struct_of(
    source_file=TEXT, row_no=BIGINT, **dict.fromkeys(RAW_FIELDS, TEXT)
)
LANDING_SCHEMA = struct_of(
    object_name=TEXT, uploaded_at=TIMESTAMP, file_bytes=BinaryType()
)
LEDGER_SCHEMA = struct_of(id=BIGINT, filename=TEXT, processed_at=TIMESTAMP)
