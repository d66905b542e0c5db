"""Market and broker constants. Jobs use them as default arguments."""

from datetime import date

# The exchange's time zone. All times are local to it.
EXCHANGE_ZONE = "Asia/Taipei"

# Exchanges whose stocks are ingested. The later one takes precedence for a code listed on both.
STOCK_EXCHANGES = ("TSE", "OTC")

# The market index, and the label that identifies derivative categories.
INDEX_EXCHANGE = "TSE"
INDEX_CODE = "001"
DERIVATIVES_LABEL = "期權"

# Broker limits: earliest date, hour from which a day's bars are served, and a 500 MiB daily quota.
HISTORY_START = date(2018, 12, 7)
RESUME_HOUR = 8
DAILY_TRAFFIC_BYTES = 524_288_000
BYTES_PER_BAR = 64

# Window lengths of the simple and exponential moving averages on daily bars.
AVERAGE_LENGTHS = (5, 10, 20, 60)

# A trading session has bars from 09:01 through 13:30, expressed in minutes since midnight.
FIRST_SESSION_MINUTE = 9 * 60 + 1
LAST_SESSION_MINUTE = 13 * 60 + 30

# Maximum daily price move, as a fraction of the previous close.
DAILY_PRICE_LIMIT = 0.1
