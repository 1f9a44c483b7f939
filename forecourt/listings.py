"""Vehicle listing schema, column groups and business limits.

Operators are domain-agnostic. Jobs pass them the column names and limits defined here.
"""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

ID_COL = "sale_id"
PRICE_COL = "price"
DAMAGE_COL = "not_repaired_damage"
DAMAGE_NOT_STATED = "-"
ANONYMOUS_FEATURES = tuple(f"v_{i}" for i in range(15))

LISTING_SCHEMA = StructType(
    [
        StructField(ID_COL, LongType()),
        StructField("name", LongType()),
        StructField("reg_date", LongType()),
        StructField("model", DoubleType()),
        StructField("brand", LongType()),
        StructField("body_type", DoubleType()),
        StructField("fuel_type", DoubleType()),
        StructField("gearbox", DoubleType()),
        StructField("power", LongType()),
        StructField("kilometer", DoubleType()),
        StructField(DAMAGE_COL, StringType()),
        StructField("region_code", LongType()),
        StructField("seller", LongType()),
        StructField("offer_type", LongType()),
        StructField("creat_date", LongType()),
        StructField(PRICE_COL, LongType()),
        *(StructField(name, DoubleType()) for name in ANONYMOUS_FEATURES),
    ]
)

# Groups of raw columns.
CONTINUOUS_FEATURES = ("power", "kilometer", *ANONYMOUS_FEATURES)
NULLABLE_CATEGORICALS = ("model", "body_type", "fuel_type", "gearbox")
HIGH_CARDINALITY_CATEGORICALS = ("name", "model", "brand", "region_code")
VEHICLE_ATTRIBUTES = (
    "model",
    "brand",
    "body_type",
    "fuel_type",
    "gearbox",
    "power",
    "kilometer",
    "region_code",
)
VEHICLE_FEATURES = (*VEHICLE_ATTRIBUTES, *ANONYMOUS_FEATURES)

# Core features for market segmentation.
ANCHOR_FEATURES = ("power", "kilometer", "v_0", "v_1", "v_2", "v_3")

# An encoded listing title and two near-constant columns, none of which predict price.
UNINFORMATIVE_COLUMNS = ("name", "seller", "offer_type")

# Derived features that duplicate another column or have near-zero variance.
REDUNDANT_FEATURES = ("car_age_month", "reg_year", "is_year_start", "creat_year")

# Maps each date column to the prefix of its derived features.
DATE_PREFIXES = {"reg_date": "reg", "creat_date": "creat"}

# Usage ratios, as (numerator, denominator) pairs.
RATIO_FEATURES = {
    "power_per_km": ("power", "kilometer"),
    "km_per_year": ("kilometer", "car_age"),
    "power_age_ratio": ("power", "car_age"),
}

# Squared and interaction terms, as pairs of columns to multiply.
PRODUCT_FEATURES = {
    "power_squared": ("power", "power"),
    "car_age_squared": ("car_age", "car_age"),
    "kilometer_squared": ("kilometer", "kilometer"),
    "power_x_car_age": ("power", "car_age"),
    "power_x_kilometer": ("power", "kilometer"),
}

# Maps each column aggregated by brand to the prefix of its mean and standard deviation columns.
BRAND_MEASURES = {"power": "brand_power", "kilometer": "brand_km"}
BRAND_STATISTICS = (
    "brand_power_mean",
    "brand_power_std",
    "brand_km_mean",
    "brand_km_std",
)

FEATURE_FAMILIES = {
    "basic": (*VEHICLE_ATTRIBUTES, DAMAGE_COL),
    "time": (
        "reg_year",
        "reg_month",
        "reg_day",
        "creat_year",
        "creat_month",
        "creat_day",
        "car_age",
        "car_age_month",
    ),
    "flags": ("is_year_start", "is_year_end", "reg_quarter", "creat_quarter"),
    "ratios": tuple(RATIO_FEATURES),
    "brand": BRAND_STATISTICS,
    "anonymous": ANONYMOUS_FEATURES,
}

# Business limits. Bounds are inclusive; mileage is in units of 10,000 km.
VALID_POWER_RANGE = (0, 600)
MAX_PLAUSIBLE_POWER = 300
MIN_VALID_PRICE = 100
LUXURY_PRICE = 50_000
MAX_KM_PER_YEAR = 10
PLAUSIBLE_RANGES = {
    "power": (0, MAX_PLAUSIBLE_POWER),
    "kilometer": (0, 30),
    PRICE_COL: (MIN_VALID_PRICE, 100_000),
    "car_age": (0, 30),
}

# Long-tailed anonymous feature used for outlier analysis and flagging.
LONG_TAILED_FEATURE = "v_14"
OUTLIER_FLAG = "is_v14_outlier"

# Maps each segmentation scheme supplied with the listings to its column.
SEGMENT_SCHEMES = {"a": "segment_a", "b": "segment_b"}
