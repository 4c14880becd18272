"""Scalar column functions shared by the jobs. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merchant_slug(name) -> Column:
    """File-safe key of a merchant name: lower-cased, spaces to '_', dots removed.

    No trimming: leading and trailing spaces become underscores, and other white
    space (a no-break space, say) stays as it is.
    """
    return F.translate(F.lower(col(name)), " .", "_")


def name_key(name) -> Column:
    """Matching key that ignores case and surrounding white space."""
    return F.lower(F.trim(col(name)))


# Standard reason texts of the two-digit authorization response codes.
DECLINE_REASONS = {
    "05": "Do not honor",
    "51": "Insufficient funds",
    "54": "Expired card",
    "57": "Transaction not permitted",
    "61": "Exceeds withdrawal limit",
    "62": "Restricted card",
    "63": "Security violation",
    "65": "Exceeds withdrawal frequency",
}


def decline_reason(code) -> Column:
    """Reason text of a response code: null for '00', 'Other' for unknown codes."""
    c = col(code)
    mapping = F.create_map(*[F.lit(x) for kv in DECLINE_REASONS.items() for x in kv])
    return (F.when(c.isNull() | (c == "00"), F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.try_element_at(mapping, c), F.lit("Other"))))


def hour_of(ts) -> Column:
    return F.hour(col(ts)).cast("int")


def day_of_week(ts) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(col(ts)).cast("int")


def is_weekend(ts) -> Column:
    return F.when(day_of_week(ts) >= 5, 1).otherwise(0).cast("int")


def network_fee(amount, rate) -> Column:
    """amount x interchange rate (percent) / 100, rounded half-up to cents."""
    return F.round(col(amount) * col(rate) / 100.0, 2)


def cross_border(country, home: str = "US") -> Column:
    """1 when the merchant country is not the home country; null reads as home."""
    return F.when(F.coalesce(col(country), F.lit(home)) != home, 1).otherwise(0).cast("int")


def share(cond: Column) -> Column:
    """Rows where ``cond`` is true over all rows of the group (null never counts)."""
    return F.try_divide(F.count_if(cond), F.count(F.lit(1)))


def ratio(num, den) -> Column:
    """num / den, null when den is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def dot(a, b) -> Column:
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y), F.lit(0.0),
                       lambda acc, v: acc + v)


def norm(a) -> Column:
    return F.sqrt(F.aggregate(F.transform(col(a), lambda x: x * x), F.lit(0.0),
                              lambda acc, v: acc + v))


def cosine(a, b) -> Column:
    """dot / (|a| |b|); null when either vector is null or has zero length."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def shortest_decimal(x) -> Column:
    """A double as the shortest decimal that reads back to the same value, with at
    least one digit after the point (5.0, 53.89), in plain notation."""
    c = col(x)
    text = c.cast("string")
    via_decimal = F.regexp_replace(c.try_cast("decimal(38, 10)").cast("string"), "0+$", "")
    out = F.when(text.rlike("[eE]"), via_decimal).otherwise(text)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(out.endswith("."), F.concat(out, F.lit("0")))
        .when(out.contains("."), out)
        .otherwise(F.concat(out, F.lit(".0"))))


# Largest entity table (rows) joined onto a fact table by broadcasting it.
BROADCAST_ROWS = 1_000_000


def sized_join(fact, dim, on, how: str = "left", max_rows: int = BROADCAST_ROWS):
    """Join a one-row-per-key table onto a fact table, broadcasting it when its
    measured row count is at most ``max_rows`` (the fact table is then not
    shuffled at all); otherwise a shuffle join, where adaptive execution splits
    the partitions of hot keys."""

    if dim.count() <= max_rows:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
