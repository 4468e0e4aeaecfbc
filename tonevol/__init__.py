"""tonevol: news and social-post tone against market volatility, as Spark jobs.

The package turns landed feeds (price bars, index closes, search interest, a
market-mood feed, news-API pages and social posts) into a ticker-day panel,
profiles and cleans it, and runs the study's statistics and models on it.

Layout:
    sources/    parse each raw feed into a typed, validated daily or per-item table
    functions/  column expressions: date parsing, p-value tails, lexicon scoring
    operators/  reusable DataFrame -> DataFrame steps (fills, rolling windows,
                quantiles, correlation, OLS with HC3 errors, ranks and AUC)
    plans/      the study's jobs, each a function of (spark, data_dir)
    streaming/  incremental and streaming versions of the feed jobs
"""

__all__ = ["config"]
