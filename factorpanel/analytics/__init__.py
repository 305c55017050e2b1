"""Analytics on the screen, facts and prices: stock selection, backtests, summaries and audits."""
