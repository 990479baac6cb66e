"""Rate datasets for downstream consumers: daily and period rates, candles and currency conversion."""
