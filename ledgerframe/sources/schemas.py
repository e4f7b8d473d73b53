"""Fixed schemas of the eight ledger tables.

Reports never infer a schema: each table is read and cast to the columns below,
so a copy with extra columns still works and a copy missing a column fails early.
"""

from __future__ import annotations

from pyspark.sql import types as T

BLOCKS = T.StructType(
    [
        T.StructField("height", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
    ]
)

ORACLE_PRICES = T.StructType(
    [
        T.StructField("block", T.LongType(), False),
        T.StructField("price", T.LongType(), False),
    ]
)

VARS_INVENTORY = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("address", T.StringType(), False),
        T.StructField("block", T.LongType(), False),
        T.StructField("balance", T.LongType(), False),
        T.StructField("dc_balance", T.LongType(), False),
        T.StructField("security_balance", T.LongType(), False),
        T.StructField("mobile_balance", T.LongType(), True),
        T.StructField("iot_balance", T.LongType(), True),
        T.StructField("staked_balance", T.LongType(), False),
    ]
)

REWARDS = T.StructType(
    [
        T.StructField("block", T.LongType(), False),
        T.StructField("time", T.LongType(), False),
        T.StructField("transaction_hash", T.StringType(), False),
        T.StructField("account", T.StringType(), False),
        T.StructField("gateway", T.StringType(), True),
        T.StructField("amount", T.LongType(), False),
    ]
)

GATEWAY_INVENTORY = T.StructType(
    [
        T.StructField("address", T.StringType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("mode", T.StringType(), False),
        T.StructField("first_block", T.LongType(), True),
        T.StructField("last_block", T.LongType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("location_hex", T.StringType(), True),
        T.StructField("elevation", T.IntegerType(), True),
        T.StructField("gain", T.IntegerType(), True),
    ]
)

GATEWAY_STATUS = T.StructType(
    [
        T.StructField("address", T.StringType(), False),
        T.StructField("online", T.StringType(), True),
        T.StructField("block", T.LongType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location", T.StringType(), False),
        T.StructField("long_street", T.StringType(), True),
        T.StructField("short_street", T.StringType(), True),
        T.StructField("long_city", T.StringType(), True),
        T.StructField("short_city", T.StringType(), True),
        T.StructField("long_state", T.StringType(), True),
        T.StructField("short_state", T.StringType(), True),
        T.StructField("long_country", T.StringType(), True),
        T.StructField("short_country", T.StringType(), True),
    ]
)

# The history of asserted cells; only reports on past places need it.
GATEWAY_LOCATIONS = T.StructType(
    [
        T.StructField("address", T.StringType(), False),
        T.StructField("block", T.LongType(), False),
        T.StructField("location", T.StringType(), True),
        T.StructField("location_hex", T.StringType(), True),
    ]
)

TABLES: dict[str, T.StructType] = {
    "blocks": BLOCKS,
    "oracle_prices": ORACLE_PRICES,
    "vars_inventory": VARS_INVENTORY,
    "accounts": ACCOUNTS,
    "rewards": REWARDS,
    "gateway_inventory": GATEWAY_INVENTORY,
    "gateway_status": GATEWAY_STATUS,
    "locations": LOCATIONS,
}

# Column holding a block height, used to split JDBC reads into ranges.
HEIGHT_COLUMN: dict[str, str] = {
    "blocks": "height",
    "oracle_prices": "block",
    "accounts": "block",
    "rewards": "block",
    "gateway_inventory": "first_block",
    "gateway_status": "block",
}
