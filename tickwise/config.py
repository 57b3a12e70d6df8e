"""Defaults of the trade pipeline.

Every operator takes these as keyword arguments; the values here are what the
live system runs with.
"""

# Alert threshold in rupees; a trade must be strictly above it.
ALERT_THRESHOLD = 180000

# Exchange pairs the feed subscribes to, lower-case.
SUBSCRIBED_PAIRS = ("btcusdt", "ethusdt", "usdttry")

# FX rate cache: a new rate is taken only when more than this many seconds
# passed since the last one was taken.
FX_TTL_SECONDS = 3600

# Rate used before any rate has been taken.
FX_FALLBACK_RATE = 87.0

# The currency the trades are converted to.
FX_CURRENCY = "INR"

# Topic the normalised trades are published to and consumed from.
TRADE_TOPIC = "raw_crypto_trades"

# Send retries of the trade publisher.
PUBLISH_RETRIES = 5

# Feed sizes: live feed, first page load, market table.
LIVE_SUMMARIES = 15
LIVE_ALERTS = 8
INITIAL_SUMMARIES = 10
INITIAL_ALERTS = 5
MARKET_TABLE_ROWS = 10

# Symbol drawn on the price chart.
CHART_SYMBOL = "btcinr"

# Display time zone of every report label.
DISPLAY_ZONE = "Asia/Kolkata"

# Stored column limits.
SYMBOL_MAX_LENGTH = 20
MONEY_TYPE = "decimal(18,2)"
MULTIPLIER_TYPE = "decimal(5,2)"

# Candidate thresholds for the alert threshold sweep.
SWEEP_THRESHOLDS = (100000.0, 180000.0, 250000.0, 500000.0, 1000000.0)
