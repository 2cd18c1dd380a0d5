"""Rankings, dashboard metrics and estimates over the Silver and Gold layers."""
