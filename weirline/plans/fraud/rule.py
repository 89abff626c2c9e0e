"""The fraud rule, shared by the streaming jobs and the batch reports."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, struct

from weirline.functions.time import MINUTE, interval
from weirline.operators.ordered import with_previous


def exceeds(amount: Column, threshold: Column | float) -> Column:
    """Return ``amount > threshold``, excluding NaN, which Spark sorts above every number."""
    return (amount > threshold) & ~isnan(amount)


@dataclass(frozen=True)
class FraudRule:
    """Matches a small payment immediately followed by a large payment on the same account.

    All thresholds are exclusive. Null and NaN amounts are neither small nor large, but break a pair like any other
    payment.
    """

    small_below: float = 1.0
    large_above: float = 500.0
    within: timedelta | None = None

    def is_small(self, amount_col: str) -> Column:
        return col(amount_col) < self.small_below

    def is_large(self, amount_col: str) -> Column:
        return exceeds(col(amount_col), self.large_above)

    def in_time(self, earlier_ts: Column, later_ts: Column) -> Column:
        return (
            lit(True)
            if self.within is None
            else later_ts - earlier_ts < interval(self.within)
        )

    def is_alert(self) -> Column:
        """Return the rule as a predicate on the output of ``with_previous_payment``."""
        within_limit = self.in_time(col("previous.ts"), col("ts"))
        return self.is_small("previous.amount") & self.is_large("amount") & within_limit


ANY_TIME_RULE = FraudRule()
ONE_MINUTE_RULE = FraudRule(within=MINUTE)


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate the at-least-once feed. Duplicates match in every column and are merged before the shuffle."""
    return payments.dropDuplicates(["account_id", "ts", "seq"])


def with_previous_payment(payments: DataFrame) -> DataFrame:
    """Deduplicate payments, then add the account's ``previous`` payment and an ``is_last`` flag to each."""
    return with_previous(
        deduplicate_payments(payments), ["account_id"], ["seq", "ts", "amount"]
    )


def filter_alerts(pairs: DataFrame, rule: FraudRule) -> DataFrame:
    """Return the large payments in ``pairs`` that raise an alert, with the small and large amounts."""
    columns = (
        "seq",
        "account_id",
        "ts",
        "previous.amount AS small_amount",
        "amount AS large_amount",
    )
    return pairs.filter(rule.is_alert()).selectExpr(*columns)


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each payment ``seq`` as its ``verdict``. Ties resolve to fraud."""
    latest = F.max(struct("reviewed_at", "is_fraud"))
    non_null_labels = labels.dropna(subset=["is_fraud"])
    return non_null_labels.groupBy(col("payment_seq").alias("seq")).agg(
        latest["is_fraud"].alias("verdict")
    )
