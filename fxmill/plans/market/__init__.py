"""Exchange rate analytics: trends, drawdowns, volatility and correlation."""
