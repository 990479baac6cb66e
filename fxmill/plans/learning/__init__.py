"""Models trained on the tick feed: forecasting, bad-tick scoring, clustering and factor extraction."""
