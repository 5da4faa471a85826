"""Price bars, volatility, value at risk (VaR) and conditional value at risk (CVaR)."""
