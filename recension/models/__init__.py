"""Statistical models of revisions. Each model aggregates the reports to counts before fitting."""
