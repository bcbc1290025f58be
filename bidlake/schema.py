"""The 85-column bid log layout.

A raw log line carries these fields in exactly this order, separated by
commas; the typed log is a table with these names and types.  Strings are kept
as delivered, ints are 32-bit and money is a double in thousandths of a unit.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names and types of the bid log, in line order (positions 0 to 84).
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("longitude", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
FIELD_COUNT = len(LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in LOG_FIELDS])
LOG_DDL = ", ".join(f"{n} {t}" for n, t in LOG_FIELDS)

# Older conversions named position 22 `long`; readers accept both names.
LEGACY_RENAMES = {"long": "longitude"}

# Raw lines as delivered: one row per line of a landed file.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("file_mtime", T.TimestampType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

# The device-id columns in the order that picks a user's key.
USER_KEY_COLUMNS = ["imei", "mac", "idfa", "androidid", "openudid"]
DEVICE_ID_COLUMNS = ["imei", "mac", "idfa", "openudid", "androidid"]

# Placeholder texts that are part of the data model.
UNKNOWN = "未知"  # "unknown": a lookup miss or a user without a device id
OTHER = "其他"  # "other": the placeholder app name that the dictionary repairs

# The columns that event-level reports show when they return whole log rows.
EVENT_PREVIEW_COLUMNS = [
    "sessionid", "adorderid", "requestmode", "requestdate", "appid", "appname",
    "cityname", "iseffective", "processnode", "isbid", "winprice", "iswin",
]
