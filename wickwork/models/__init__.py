"""Statistical models of volatility, co-movement and calendar effects."""
