"""Typed schemas of the four panel tables, in their stored column order.

The CSV column orders are the orders the files arrive in; loaders bind those
columns by position and then project to the stored order.
"""

from pyspark.sql import types as T

HOUSEHOLDS = T.StructType([
    T.StructField("hh_id", T.LongType()),
    T.StructField("hh_race", T.IntegerType()),
    T.StructField("hh_is_latinx", T.IntegerType()),
    T.StructField("hh_zip_code", T.StringType()),
    T.StructField("hh_state", T.StringType()),
    T.StructField("hh_income", T.IntegerType()),
    T.StructField("hh_size", T.IntegerType()),
    T.StructField("hh_residence_type", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("prod_id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("module", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("units", T.StringType()),
])

MONEY = T.DecimalType(12, 2)

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("hh_id", T.LongType()),
    T.StructField("trip_date", T.DateType()),
    T.StructField("retailer", T.IntegerType()),
    T.StructField("store_code", T.LongType()),
    T.StructField("store_zip3", T.StringType()),
    T.StructField("total_spent", MONEY),
])

PURCHASES = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_paid", MONEY),
    T.StructField("coupon_value", MONEY),
    T.StructField("deal_flag", T.IntegerType()),
])

SCHEMAS = {
    "households": HOUSEHOLDS,
    "products": PRODUCTS,
    "trips": TRIPS,
    "purchases": PURCHASES,
}

# Column order of each CSV file after its unnamed index column.
CSV_ORDER = {
    "households": ["hh_id", "hh_race", "hh_is_latinx", "hh_zip_code", "hh_state",
                   "hh_income", "hh_size", "hh_residence_type"],
    "products": ["brand", "department", "prod_id", "category", "module", "amount", "units"],
    "trips": ["hh_id", "trip_date", "retailer", "store_code", "store_zip3", "total_spent",
              "trip_id"],
    "purchases": ["trip_id", "quantity", "price_paid", "coupon_value", "deal_flag", "prod_id"],
}
