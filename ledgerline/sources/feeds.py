"""Feed specifications: how each company's raw feed maps onto the shared sales schema.

The two companies deliver the same facts under different names, date orders,
currencies and vocabularies. Instead of two cleaning routines, each feed is
described once by a ``FeedSpec`` and a single cleaning plan reads it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from ledgerline.functions.dates import DAY_FIRST, YEAR_FIRST

SHARED_COLUMNS = (
    "order_id", "order_date", "product_name", "category", "quantity",
    "unit_price_inr", "region", "payment_mode", "source_company",
)

SILVER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price_inr", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("payment_mode", T.StringType()),
    T.StructField("source_company", T.StringType()),
    T.StructField("line_total_inr", T.DecimalType(18, 2)),
])

SILVER_TEXT_COLUMNS = ("order_id", "product_name", "category", "region", "payment_mode", "source_company")


@dataclass(frozen=True)
class FeedSpec:
    """Everything that differs between two feeds of the same sales facts.

    ``columns`` maps each shared column to the feed's own column name.
    ``tokens_are_missing`` says whether the feed's reader treats empty text and
    NA tokens as missing (a CSV reader does) or only null (a JSON reader).
    ``price_rate`` converts the feed's currency to INR before rounding.
    ``category_lookup`` / ``region_lookup`` say whether the value is looked up
    in a vocabulary map (exact match, else the default) or taken as delivered.
    """

    label: str
    rank: int
    table: str
    columns: dict[str, str]
    date_order: str
    tokens_are_missing: bool
    price_rate: float | None
    category_lookup: bool
    region_lookup: bool
    trim_category: bool
    category_default: str = "Unmapped"
    region_default: str = "Unknown"
    business_columns: tuple[str, ...] = field(default=())

    def raw(self, shared: str) -> str:
        return self.columns[shared]

    def text_schema(self) -> T.StructType:
        """Declared read schema: business columns as text, lineage typed."""
        fields = [T.StructField(c, T.StringType()) for c in self.business_columns]
        fields += [T.StructField("ingest_seq", T.LongType()), T.StructField("received_at", T.TimestampType())]
        return T.StructType(fields)


# Exchange rate used to bring company B's USD prices to INR, one rate for all dates.
USD_TO_INR = 83.0

FEED_A = FeedSpec(
    label="Company A",
    rank=1,
    table="feed_a_orders",
    columns={
        "order_id": "order_id", "order_date": "order_date", "product_name": "product_name",
        "category": "category", "quantity": "quantity", "unit_price": "unit_price_inr",
        "region": "region", "payment_mode": "payment_mode",
    },
    date_order=YEAR_FIRST,
    tokens_are_missing=True,
    price_rate=None,
    category_lookup=False,
    region_lookup=False,
    trim_category=True,
    business_columns=("order_id", "order_date", "product_name", "category", "quantity",
                      "unit_price_inr", "region", "payment_mode"),
)

FEED_B = FeedSpec(
    label="Company B",
    rank=2,
    table="feed_b_transactions",
    columns={
        "order_id": "transactionId", "order_date": "txnDate", "product_name": "itemName",
        "category": "department", "quantity": "qtySold", "unit_price": "unitPriceUsd",
        "region": "salesRegion", "payment_mode": "paymentType",
    },
    date_order=DAY_FIRST,
    tokens_are_missing=False,
    price_rate=USD_TO_INR,
    category_lookup=True,
    region_lookup=True,
    trim_category=False,
    business_columns=("transactionId", "txnDate", "itemName", "department", "qtySold",
                      "unitPriceUsd", "salesRegion", "paymentType"),
)

FEEDS = (FEED_A, FEED_B)
FEED_BY_LABEL = {f.label: f for f in FEEDS}
