"""Study-wide defaults. Every job takes these as overridable parameters."""

import datetime as _dt

# Study window: start included, end excluded for feeds; the daily calendar
# includes the end date as well.
STUDY_START = _dt.date(2020, 1, 1)
STUDY_END = _dt.date(2026, 1, 1)

# Ticker of the broad-market benchmark in the bar feed.
BENCHMARK = "IDX"

# Series names of the two index feeds.
VOLATILITY_INDEX = "^VOLA"
TEN_YEAR_YIELD = "^TENY"

# Trading days per year, for annualising.
PERIODS_PER_YEAR = 252

# Rolling window length, in rows, of both volatility measures.
VOL_WINDOW = 21

# Score above which a text counts as positive, below minus which negative.
POLARITY_THRESHOLD = 0.2

# The 33 panel columns in output order.
PANEL_COLUMNS = [
    "date", "ticker", "open", "high", "low", "close", "volume",
    "returns", "volatility_21d", "parkinson_vol", "volume_change", "intraday_range",
    "vix", "treasury_yield", "covid_trend",
    "fear_greed_value", "fear_greed_label", "fear_greed_numeric",
    "twitter_sentiment_mean", "twitter_sentiment_std", "twitter_positive_pct",
    "twitter_negative_pct", "twitter_tweet_count", "twitter_source",
    "polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct",
    "polygon_article_count",
    "news_sentiment_mean", "news_positive_pct", "news_negative_pct", "news_count",
    "missing_flags",
]

# Core columns whose nulls are listed in missing_flags, in this order.
CORE_COLUMNS = [
    "volatility_21d", "parkinson_vol", "vix", "treasury_yield",
    "fear_greed_value", "news_sentiment_mean", "twitter_sentiment_mean",
    "polygon_sentiment_mean",
]

# Columns carried forward within each ticker when the panel is cleaned.
CLEAN_FILL_COLUMNS = [
    "vix", "treasury_yield", "fear_greed_value", "fear_greed_numeric", "covid_trend",
    "polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct",
    "news_sentiment_mean", "news_positive_pct", "news_negative_pct",
]

# Features of the next-day volatility direction models.
MARKET_FEATURES = [
    "vix", "treasury_yield", "covid_trend", "volatility_21d", "parkinson_vol",
    "returns", "volume_change", "intraday_range",
]
SENTIMENT_FEATURES = [
    "polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct",
    "fear_greed_numeric", "fear_greed_value",
]
