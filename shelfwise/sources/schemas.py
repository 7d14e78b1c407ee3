"""Declared schemas of the store tables.

Every table is read with one of these schemas instead of letting Spark infer
types, so that a file written by another tool with a slightly different type
fails early rather than silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(
    ("category_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
)

SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("name", StringType()),
    ("phone", StringType()),
    ("email", StringType()),
    ("address", StringType()),
    ("contact_info", StringType()),
    ("reliability_score", IntegerType()),
    ("last_delivery_date", DateType()),
)

EMPLOYEES = _schema(
    ("employee_id", LongType()),
    ("name", StringType()),
    ("role", StringType()),
    ("username", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("barcode", StringType()),
    ("price", MONEY),
    ("stock_quantity", IntegerType()),
    ("category_id", LongType()),
    ("low_stock_threshold", IntegerType()),
    ("supplier_id", LongType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("phone", StringType()),
    ("email", StringType()),
    ("address", StringType()),
    ("created_at", TimestampNTZType()),
)

POS_SALES = _schema(
    ("sale_id", LongType()),
    ("sale_time", TimestampNTZType()),
    ("total_amount", MONEY),
    ("payment_method", StringType()),
    ("customer_id", LongType()),
    ("employee_id", LongType()),
)

SALE_ITEMS = _schema(
    ("sale_item_id", LongType()),
    ("sale_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("subtotal", MONEY),
)

NOTIFICATIONS = _schema(
    ("notification_id", LongType()),
    ("product_id", LongType()),
    ("message", StringType()),
    ("status", StringType()),
    ("notification_type", StringType()),
    ("created_at", TimestampNTZType()),
    ("read_at", TimestampNTZType()),
)

CART_ITEM = StructType(
    [StructField("product_id", LongType(), True), StructField("quantity", IntegerType(), True)]
)

SALE_REQUESTS = _schema(
    ("sale_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("payment_method", StringType()),
    ("customer_id", LongType()),
    ("employee_id", LongType()),
    ("items", ArrayType(CART_ITEM, True)),
)

CHANGE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("action", StringType()),
    ("target_id", LongType()),
    ("amount", IntegerType()),
    ("new_price", MONEY),
)

# Table name -> schema, in the order the store's schema declares them.
SCHEMAS: dict[str, StructType] = {
    "categories": CATEGORIES,
    "suppliers": SUPPLIERS,
    "employees": EMPLOYEES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "pos_sales": POS_SALES,
    "sale_items": SALE_ITEMS,
    "notifications": NOTIFICATIONS,
    "sale_requests": SALE_REQUESTS,
    "change_requests": CHANGE_REQUESTS,
}

# Purchases from suppliers, which come from the ordering system instead of the tills.
PURCHASES: dict[str, StructType] = {
    "purchase_orders": _schema(
        ("order_id", LongType()),
        ("supplier_id", LongType()),
        ("order_date", DateType()),
        ("status", StringType()),
    ),
    "purchase_order_items": _schema(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("unit_price", MONEY),
    ),
    "purchase_deliveries": _schema(
        ("delivery_id", LongType()),
        ("order_item_id", LongType()),
        ("delivered_at", TimestampNTZType()),
        ("quantity", IntegerType()),
    ),
}

# Primary key of each table (its first column).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Allowed values of the enumerated columns, as the store's schema lists them.
ROLES = ("ADMIN", "CASHIER", "MANAGER")
PAYMENT_METHODS = ("CASH", "CARD", "UPI", "WALLET")
