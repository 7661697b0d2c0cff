"""Jobs: per-report entry points and the warehouse refresh plans."""
