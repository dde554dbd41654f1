"""Match a stream of memberships to a stream of payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull

from varve.functions.federation import has_status
from varve.model.feeds import LANDING_ORDER_COLUMNS, MEMBERSHIPS, PAYMENTS
from varve.operators.dedup import first_per_key
from varve.operators.joins import lookup_join
from varve.operators.pruning import key_range_filter
from varve.operators.shape import union_all
from varve.session import materialize
from varve.sources.archive import FeedArchive, drop_null_keys
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import replay
from varve.streaming.batches import process_available_batches

PAYMENT_WINDOW = timedelta(days=30)
PURCHASE_COLUMNS = ("membership_id", "price_nok", "created_at", *LANDING_ORDER_COLUMNS)
RECEIPT_COLUMNS = ("membership_id", "payment_id", "paid_at")


class PaymentMatcher:
    """Tracks the payments made within 30 days of purchase for each priced membership.

    Either side may arrive arbitrarily late, so no watermark could safely evict the state of a
    stream-stream join. Both sides are stored in tables instead, and each micro-batch recomputes
    the matches for the affected memberships.
    """

    def __init__(self, lake: Lakehouse) -> None:
        self.purchases = lake.table("payment_match", "purchases", MEMBERSHIPS.key)
        self.receipts = lake.log("payment_match", "receipts")
        self.matches = lake.table("payment_match", "matches", MEMBERSHIPS.key)
        self._checkpoint = lake.checkpoint("payment_match", "matches")

    def consume(self, memberships: DataFrame, payments: DataFrame) -> None:
        """Process the union of both streams so that they share a single checkpoint."""
        paid_payments = drop_null_keys(payments, PAYMENTS).where(
            has_status("paid") & isnotnull("paid_at")
        )
        combined = union_all(
            [
                memberships.select(*PURCHASE_COLUMNS),
                paid_payments.select(*RECEIPT_COLUMNS),
            ]
        )
        process_available_batches(
            drop_null_keys(combined, MEMBERSHIPS), self._checkpoint, self.apply
        )
        for table in (self.purchases, self.matches):
            table.compact_if_due()

    def apply(self, batch: DataFrame, tag: str) -> None:
        is_receipt = isnotnull("payment_id")
        incoming_receipts = batch.where(is_receipt).select(*RECEIPT_COLUMNS)
        receipts = self.receipts.append(
            incoming_receipts.sortWithinPartitions(MEMBERSHIPS.id), tag
        )
        incoming_purchases = batch.where(~is_receipt).select(*PURCHASE_COLUMNS)
        candidates = incoming_purchases.unionByName(
            self.purchases.read_keys_of(incoming_purchases)
        )
        purchases = first_per_key(candidates, MEMBERSHIPS.key, LANDING_ORDER_COLUMNS)
        purchases = self.purchases.replace_groups(purchases, tag)

        affected_purchases = materialize(
            self.purchases.read_keys_of(union_all([purchases, receipts]))
        )
        pruned_receipts = self.receipts.read().where(
            key_range_filter(affected_purchases, MEMBERSHIPS.id)
        )
        self.matches.replace_groups(
            match_payments(affected_purchases, pruned_receipts), tag
        )

    def read(self) -> DataFrame:
        priced = self.matches.read().where("price_nok > 0 AND created_at IS NOT NULL")
        return priced.drop("price_nok")


def match_payments(purchases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each purchase's distinct payment count and first payment time in `PAYMENT_WINDOW`."""
    purchase_details = purchases.select("membership_id", "created_at", "price_nok")
    in_window = col("paid_at").between(
        col("created_at"), col("created_at") + PAYMENT_WINDOW
    )
    payment_stats = (
        lookup_join(receipts, purchase_details, "membership_id", how="inner")
        .where(in_window)
        .groupBy("membership_id")
        .agg(
            count_distinct("payment_id").alias("n_payments"),
            F.min("paid_at").alias("first_paid_at"),
        )
    )
    return purchase_details.join(payment_stats, "membership_id", "left").fillna(
        0, ["n_payments"]
    )


def stream_membership_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and report which priced memberships were paid within 30 days of purchase."""
    lake = Lakehouse.temporary(spark)
    matcher = PaymentMatcher(lake)
    for _ in replay(
        FeedArchive(spark, data_dir), lake.landing, [MEMBERSHIPS, PAYMENTS]
    ):
        matcher.consume(lake.landing.stream(MEMBERSHIPS), lake.landing.stream(PAYMENTS))
    return matcher.read()
