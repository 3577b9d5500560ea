"""Event name and outcome constants, matched exactly. The logs accept other event names, but the models ignore them."""

SUBSCRIPTION_CREATED = "subscription_created"
SUBSCRIPTION_CANCELLED = "subscription_cancelled"
PLAN_CHANGED = "plan_changed"
INVOICE_CREATED = "invoice_created"

PAYMENT_ATTEMPTED = "payment_attempted"
PAYMENT_SUCCEEDED = "payment_succeeded"
PAYMENT_FAILED = "payment_failed"
TERMINAL_EVENTS = (PAYMENT_SUCCEEDED, PAYMENT_FAILED)
CHARGE_EVENTS = (PAYMENT_ATTEMPTED, *TERMINAL_EVENTS)

SESSION_STARTED = "session_started"
FEATURE_USED = "feature_used"
CANCEL_INTENT = "cancel_intent"
USAGE_EVENTS = (SESSION_STARTED, FEATURE_USED)

SUCCEEDED = "succeeded"
FAILED = "failed"
UNKNOWN_REASON = "unknown"

# Payment failure rate above which a period is flagged as unhealthy.
MAX_FAILURE_RATE = 0.2
