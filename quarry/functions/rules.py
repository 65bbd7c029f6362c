"""Business rules of the two processing profiles, as data plus Column builders.

The *strict* profile validates against a closed list of event types, scores by
completeness and classifies by type prefix.  The *lenient* profile accepts any
string type, scores by identity fields and classifies by keywords in the type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten event types the strict profile accepts (exact, case-sensitive).
ALLOWED_EVENT_TYPES = (
    "USER_LOGIN", "USER_LOGOUT", "INVOICE_CREATED", "INVOICE_UPDATED",
    "INVOICE_DELETED", "PAYMENT_RECEIVED", "CUSTOMER_CREATED",
    "CUSTOMER_UPDATED", "PRODUCT_CREATED", "PRODUCT_UPDATED",
)

# Keys a strict event must carry (a JSON null value still counts as present).
STRICT_REQUIRED_KEYS = ("event_id", "event_type", "company_id", "timestamp")

# Keys a lenient event must carry.
LENIENT_REQUIRED_KEYS = ("event_id", "event_type")

# Optional fields whose absence (or JSON null) costs a tenth of the strict score.
COMPLETENESS_FIELDS = ("user_id", "ip_address", "user_agent", "session_id")

# Strict context: event-type prefix -> business context, first match wins.
CONTEXT_PREFIXES = (
    ("USER_", "user_activity"),
    ("INVOICE_", "billing"),
    ("PAYMENT_", "payments"),
    ("CUSTOMER_", "customer_management"),
    ("PRODUCT_", "product_management"),
)

# Lenient context: word contained in the event type -> context, first match wins.
CONTEXT_KEYWORDS = (
    ("Transaction", "financial"),
    ("Account", "account_management"),
    ("User", "user_management"),
)

DEFAULT_CONTEXT = "other"

# Lenient identity score: base plus weight per truthy field, capped at 1.00.
IDENTITY_BASE_TENTHS = 5
IDENTITY_WEIGHTS_TENTHS = (("event_id", 2), ("event_type", 2), ("company_id", 1))

PIPELINE_VERSION = "1.0.0"


def tenths_to_score(tenths: Column) -> Column:
    """Integer tenths -> decimal(3,2) score, exact."""
    return (tenths.cast("decimal(4,0)") / F.lit(10)).cast("decimal(3,2)")


def context_by_prefix(event_type: Column) -> Column:
    """Strict business context from the event-type prefix (the prefix must be followed by more text)."""
    out = None
    for prefix, context in CONTEXT_PREFIXES:
        cond = event_type.startswith(prefix) & (F.length(event_type) > len(prefix))
        out = F.when(cond, context) if out is None else out.when(cond, context)
    return out.otherwise(DEFAULT_CONTEXT)


def context_by_keyword(event_type: Column) -> Column:
    """Lenient business context from the first keyword contained in the event type."""
    out = None
    for word, context in CONTEXT_KEYWORDS:
        cond = F.coalesce(event_type.contains(word), F.lit(False))
        out = F.when(cond, context) if out is None else out.when(cond, context)
    return out.otherwise(DEFAULT_CONTEXT)


def strict_partition_key(company_text: Column, event_type: Column) -> Column:
    """``<company>_<type>``; NULL when the company is NULL."""
    return F.concat(company_text, F.lit("_"), event_type)


def score_hundredths(score: Column) -> Column:
    """A decimal(3,2) score as an integer number of hundredths."""
    return (score * 100).cast("bigint")


def mean_half_up(sum_hundredths: Column, n: Column) -> Column:
    """``sum / n`` rounded half up to 2 places as decimal(3,2), in exact integer arithmetic.

    Averaging decimals first and rounding after would round twice; keeping the
    sum in hundredths and the count lets partial aggregates merge exactly.
    NULL when ``n`` is 0 or NULL.
    """
    a = F.lit(2) * sum_hundredths + n
    b = F.lit(2) * n
    q = ((a - F.pmod(a, b)) / b).cast("bigint")
    return F.when(n > 0, (q.cast("decimal(20,0)") / F.lit(100)).cast("decimal(3,2)"))
