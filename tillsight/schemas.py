"""Declared schemas of every input and stored table.

Nothing is inferred: the export is bound by position, JSON bodies are parsed
under fixed shapes, and envelopes of landed responses are declared.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine export fields, in file order.  The line import reads the first eight.
EXPORT_FIELDS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "store_id",
]
LINE_EXPORT_FIELDS = EXPORT_FIELDS[:8]


def export_text_schema(with_store: bool = True) -> T.StructType:
    fields = EXPORT_FIELDS if with_store else LINE_EXPORT_FIELDS
    return T.StructType([T.StructField(name, T.StringType(), True) for name in fields])


# Landed sales export table: one row per export line, all fields as text.
SALES_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
    ]
    + [T.StructField(name, T.StringType(), True) for name in EXPORT_FIELDS]
)

MERCHANT_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

QUEUE_POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), False),
        T.StructField("polled_at", T.TimestampType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

POSTAL_FILE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), True),
        T.StructField("lat", T.StringType(), True),
        T.StructField("lon", T.StringType(), True),
    ]
)

# Only the parts of a merchant search answer that the import reads.
MERCHANT_VALUES_SCHEMA = T.StructType(
    [
        T.StructField("merchantStreetAddress", T.StringType()),
        T.StructField("merchantCity", T.StringType()),
        T.StructField("merchantState", T.StringType()),
        T.StructField("merchantPostalCode", T.StringType()),
        T.StructField("visaMerchantName", T.StringType()),
        T.StructField("merchantCategoryCodeDesc", T.ArrayType(T.StringType())),
        T.StructField("primaryMerchantCategoryCode", T.StringType()),
    ]
)
MERCHANT_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "merchantSearchServiceResponse",
            T.StructType(
                [
                    T.StructField(
                        "response",
                        T.ArrayType(
                            T.StructType([T.StructField("responseValues", MERCHANT_VALUES_SCHEMA)])
                        ),
                    )
                ]
            ),
        )
    ]
)

# A queue poll body.  waitTime is declared as text so that a JSON number is
# kept as written.
QUEUE_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "responseData",
            T.StructType(
                [
                    T.StructField(
                        "merchantList",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("name", T.StringType()),
                                    T.StructField("waitTime", T.StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

# Merchant attributes attached to an invoice, in our names.
MERCHANT_FIELDS = ["street", "city", "state", "postal_code", "name", "category", "category_code"]
MERCHANT_STRUCT = T.StructType([T.StructField(name, T.StringType()) for name in MERCHANT_FIELDS])

# Our merchant field -> the attribute name of the original documents, in
# document order.
MERCHANT_DOCUMENT_KEYS = {
    "street": "merchantStreetAddress",
    "city": "merchantCity",
    "state": "merchantState",
    "postal_code": "merchantPostalCode",
    "name": "visaMerchantName",
    "category": "merchantCategoryCodeDesc",
    "category_code": "primaryMerchantCategoryCode",
}

MONEY = T.DecimalType(38, 4)
PRICE = T.DecimalType(18, 4)
