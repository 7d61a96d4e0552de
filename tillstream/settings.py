"""The chain's business rules. Jobs take them as defaults and accept other values."""

from datetime import timedelta

# The zone in which a business day starts and ends.
BUSINESS_ZONE = "+05:30"

# How far behind the newest event an order or payment may be and still count.
ALLOWED_DELAY = timedelta(minutes=2)

# How long a customer has to pay.
PAYMENT_LIMIT = timedelta(minutes=15)

# How often the scheduled job makes a pass over what has landed.
SCHEDULE = timedelta(minutes=2)
