"""Statistical models of prices, weights, saleyards and followers, fitted on Spark."""
