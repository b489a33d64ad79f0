"""DataFrame-to-DataFrame operators of the warehouse: cleaning, loading, history, checks and reports."""
