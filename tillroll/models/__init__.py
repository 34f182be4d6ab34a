"""Statistical models fitted on the shop's own data."""
