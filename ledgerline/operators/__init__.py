"""Row-level operators of the warehouse: cleaning, quality, revenue, lifetime value and checks."""
