"""Job plans: feature tables of one run wired together, and runnable jobs."""
